WITH daily_customers AS (
    SELECT * FROM valid_customers QUALIFY seq = max(seq) OVER (PARTITION BY id_cliente, data_lote)
),
days AS (
    SELECT id_conta, data_lote AS day FROM extracts
    UNION SELECT id_conta, c.data_lote FROM extracts JOIN daily_customers c USING (id_cliente)
),
states AS (
    SELECT d.id_conta, d.day, e.id_cliente, e.tipo_conta, c.segmento_cliente
    FROM days d
    ASOF JOIN extracts e ON e.id_conta = d.id_conta AND d.day >= e.data_lote
    ASOF LEFT JOIN daily_customers c ON c.id_cliente = e.id_cliente AND d.day >= c.data_lote
),
runs AS (
    SELECT * FROM states
    QUALIFY lag([id_cliente, tipo_conta, segmento_cliente]) OVER (PARTITION BY id_conta ORDER BY day)
            IS DISTINCT FROM [id_cliente, tipo_conta, segmento_cliente]
)
SELECT id_conta, day AS valid_from, lead(day) OVER (PARTITION BY id_conta ORDER BY day) AS valid_to,
       id_cliente, tipo_conta, segmento_cliente
FROM runs
