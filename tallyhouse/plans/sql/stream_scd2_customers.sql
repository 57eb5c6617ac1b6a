WITH versions AS (
    SELECT * FROM valid_customers
    QUALIFY lag([nome_cliente, segmento_cliente]) OVER (PARTITION BY id_cliente ORDER BY data_lote, seq)
            IS DISTINCT FROM [nome_cliente, segmento_cliente]
)
SELECT id_cliente, row_number() OVER log AS version, seq, nome_cliente, segmento_cliente,
       data_lote::TIMESTAMP AS _data_inicio, lead(_data_inicio) OVER log AS _data_fim,
       _data_fim IS NULL AS _registro_atual
FROM versions WINDOW log AS (PARTITION BY id_cliente ORDER BY data_lote, seq)
