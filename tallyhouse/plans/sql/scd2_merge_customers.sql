WITH RECURSIVE runs AS (
    SELECT *, CASE WHEN data_lote <= '2024-01-01' THEN TIMESTAMP '2024-01-01'
                   WHEN data_lote <= '2024-07-01' THEN TIMESTAMP '2024-07-01' ELSE TIMESTAMP '2025-01-01' END AS run
    FROM valid_customers
    QUALIFY row_number() OVER (PARTITION BY id_cliente, run ORDER BY data_lote DESC, seq DESC) = 1
),
versions AS (
    (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY run) = 1)
    UNION ALL
    SELECT r.* FROM versions v JOIN runs r ON r.id_cliente = v.id_cliente AND r.run > v.run
    WHERE r.nome_cliente <> v.nome_cliente OR r.segmento_cliente <> v.segmento_cliente
    QUALIFY row_number() OVER (PARTITION BY r.id_cliente ORDER BY r.run) = 1
)
SELECT id_cliente, nome_cliente, cpf, segmento_cliente, email, run AS _data_inicio,
       lead(run) OVER (PARTITION BY id_cliente ORDER BY run) AS _data_fim, _data_fim IS NULL AS _registro_atual
FROM versions
