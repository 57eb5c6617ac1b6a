SELECT id_transacao, id_cliente, data_transacao, amount::DOUBLE AS valor_transacao,
       count(id_cliente) OVER earlier AS n_prior, (sum(amount) OVER earlier)::DOUBLE / nullif(n_prior, 0) AS prior_mean,
       amount > 50000 AS high_value, n_prior >= 5 AND amount * n_prior > 3 * sum(amount) OVER earlier AS unusual
FROM first_seen
WINDOW earlier AS (PARTITION BY id_cliente ORDER BY data_lote, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY high_value OR unusual
