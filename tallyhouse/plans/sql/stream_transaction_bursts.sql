WITH marked AS (
    SELECT *, coalesce(data_transacao >= lag(data_transacao) OVER own + INTERVAL 10 MINUTE, true) AS opens
    FROM first_seen WHERE id_cliente IS NOT NULL WINDOW own AS (PARTITION BY id_cliente ORDER BY data_transacao)
)
SELECT id_cliente, min(data_transacao) AS burst_start, max(data_transacao) AS burst_end,
       count(*) AS n_transactions, sum(amount)::DOUBLE AS total_amount
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY id_cliente ORDER BY data_transacao) AS burst FROM marked)
GROUP BY id_cliente, burst HAVING count(*) >= 3
