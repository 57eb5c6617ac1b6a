WITH RECURSIVE versions AS (
    (SELECT * FROM extracts QUALIFY row_number() OVER (PARTITION BY id_conta ORDER BY data_lote) = 1)
    UNION ALL
    SELECT e.* FROM versions v JOIN extracts e ON e.id_conta = v.id_conta AND e.data_lote > v.data_lote
    WHERE e.tipo_conta <> v.tipo_conta OR e.saldo_atual <> v.saldo_atual
    QUALIFY row_number() OVER (PARTITION BY e.id_conta ORDER BY e.data_lote) = 1
)
SELECT id_conta, id_cliente, tipo_conta, saldo_atual, data_lote::TIMESTAMP AS _data_inicio,
       lead(_data_inicio) OVER (PARTITION BY id_conta ORDER BY data_lote) AS _data_fim,
       _data_fim IS NULL AS _registro_atual
FROM versions
