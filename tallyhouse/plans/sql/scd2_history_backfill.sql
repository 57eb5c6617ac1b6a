WITH daily AS (
    SELECT * FROM valid_customers QUALIFY seq = max(seq) OVER (PARTITION BY id_cliente, data_lote)
),
versions AS (
    SELECT * FROM daily
    QUALIFY lag([nome_cliente, segmento_cliente]) OVER (PARTITION BY id_cliente ORDER BY data_lote)
            IS DISTINCT FROM [nome_cliente, segmento_cliente]
)
SELECT id_cliente, nome_cliente, cpf, segmento_cliente, email, data_lote::TIMESTAMP AS _data_inicio,
       lead(_data_inicio) OVER (PARTITION BY id_cliente ORDER BY data_lote) AS _data_fim,
       _data_fim IS NULL AS _registro_atual
FROM versions
