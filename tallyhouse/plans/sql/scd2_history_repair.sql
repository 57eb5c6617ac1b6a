WITH starts AS (
    SELECT id_cliente, nome_cliente, segmento_cliente, _data_inicio FROM clientes_legado WHERE id_cliente IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_cliente, _data_inicio
                               ORDER BY nome_cliente DESC NULLS LAST, segmento_cliente DESC NULLS LAST) = 1
),
versions AS (
    SELECT * FROM starts
    QUALIFY lag([nome_cliente, segmento_cliente]) OVER (PARTITION BY id_cliente ORDER BY _data_inicio)
            IS DISTINCT FROM [nome_cliente, segmento_cliente]
)
SELECT *, lead(_data_inicio) OVER (PARTITION BY id_cliente ORDER BY _data_inicio) AS _data_fim,
       _data_fim IS NULL AS _registro_atual
FROM versions
