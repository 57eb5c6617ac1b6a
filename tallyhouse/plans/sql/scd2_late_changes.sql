WITH instants AS (
    SELECT * FROM valid_customers
    QUALIFY row_number() OVER (PARTITION BY id_cliente, data_alteracao ORDER BY data_lote DESC, seq DESC) = 1
),
versions AS (
    SELECT * FROM instants
    QUALIFY lag([nome_cliente, segmento_cliente]) OVER (PARTITION BY id_cliente ORDER BY data_alteracao)
            IS DISTINCT FROM [nome_cliente, segmento_cliente]
)
SELECT id_cliente, nome_cliente, segmento_cliente, data_alteracao AS _data_inicio,
       lead(data_alteracao) OVER (PARTITION BY id_cliente ORDER BY data_alteracao) AS _data_fim,
       _data_fim IS NULL AS _registro_atual
FROM versions
