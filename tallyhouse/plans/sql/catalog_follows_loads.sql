WITH runs(after_batch, through) AS (
    VALUES ('b1', DATE '2024-01-01'), ('b2', DATE '2024-07-01'), ('b3', DATE 'infinity')
),
loaded AS (
    SELECT after_batch, id_cliente, amount FROM judged JOIN runs ON data_lote <= through WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY after_batch, id_transacao ORDER BY data_lote DESC, seq DESC) = 1
),
registered AS (
    SELECT after_batch, id_cliente, segmento_cliente FROM valid_customers JOIN runs ON data_lote <= through
    QUALIFY row_number() OVER (PARTITION BY after_batch, id_cliente ORDER BY data_lote DESC, seq DESC) = 1
)
SELECT after_batch, segmento_cliente, count(amount) AS n_transactions, coalesce(sum(amount), 0)::DOUBLE AS volume,
       count(*) - count(amount) AS n_customers
FROM (
    SELECT after_batch, segmento_cliente, amount FROM loaded LEFT JOIN registered USING (after_batch, id_cliente)
    UNION ALL SELECT after_batch, segmento_cliente, NULL FROM registered
)
GROUP BY ALL
