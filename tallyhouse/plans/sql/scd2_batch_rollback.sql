WITH versions AS (
    SELECT * FROM extracts WHERE data_lote <> '2024-07-01'
    QUALIFY lag((tipo_conta, saldo_atual)) OVER (PARTITION BY id_conta ORDER BY data_lote)
            IS DISTINCT FROM (tipo_conta, saldo_atual)
)
SELECT id_conta, tipo_conta, saldo_atual, data_lote::TIMESTAMP AS _data_inicio,
       lead(_data_inicio) OVER (PARTITION BY id_conta ORDER BY data_lote) AS _data_fim,
       _data_fim IS NULL AS _registro_atual
FROM versions
