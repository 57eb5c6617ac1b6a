WITH placed AS (
    SELECT id_cliente, amount, amount * count(*) OVER own > 3 * sum(amount) OVER own AS unusual,
           epoch_us(data_transacao) - epoch_us(lag(data_transacao) OVER (own ORDER BY data_transacao)) AS gap
    FROM trusted WHERE id_cliente IS NOT NULL
    WINDOW own AS (PARTITION BY id_cliente)
)
SELECT id_cliente, count(*) AS n_transactions, sum(amount)::DOUBLE / count(*) AS mean_amount,
       count(*) FILTER (amount > 10000) AS n_high_value, count(*) FILTER (unusual) AS n_anomalies,
       count(*) FILTER (gap < 600000000) AS n_rapid, min(gap) / 1e6 AS min_gap_seconds
FROM placed GROUP BY id_cliente
