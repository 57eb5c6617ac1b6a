WITH old_transactions AS (
    SELECT * FROM judged WHERE is_valid AND data_lote <= '2024-12-01'
    QUALIFY row_number() OVER (PARTITION BY id_transacao ORDER BY data_lote DESC, seq DESC) = 1
),
old_features AS (
    SELECT id_cliente, count(*), sum(amount)::DOUBLE, sum(amount)::DOUBLE / count(*), max(amount)::DOUBLE,
           max(data_transacao), count(*) FILTER (amount > 10000)
    FROM old_transactions GROUP BY id_cliente
)
SELECT *, TIMESTAMP '2024-12-01' AS _data_processamento FROM (FROM features INTERSECT FROM old_features)
UNION ALL
SELECT *, TIMESTAMP '2025-01-01' FROM (FROM features EXCEPT FROM old_features)
