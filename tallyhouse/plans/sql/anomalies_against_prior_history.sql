SELECT id_transacao, id_cliente, data_transacao, amount::DOUBLE AS valor_transacao, count(*) OVER earlier AS n_prior,
       (sum(amount) OVER earlier)::DOUBLE / n_prior AS prior_mean, stddev_samp(excess) OVER earlier AS prior_stddev,
       (amount - prior_mean) / nullif(prior_stddev, 0) AS z_score
FROM (SELECT *, amount - first(amount) OVER (PARTITION BY id_cliente ORDER BY data_transacao) AS excess FROM trusted)
WHERE id_cliente IS NOT NULL
WINDOW earlier AS (PARTITION BY id_cliente ORDER BY data_transacao RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
QUALIFY n_prior >= 5 AND amount * n_prior > 3 * sum(amount) OVER earlier
