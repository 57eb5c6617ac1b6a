WITH typed AS (
    SELECT *, linha ->> '$.id_transacao' AS id, linha ->> '$.data_transacao' AS stamp,
           TRY_CAST(linha ->> '$.valor_transacao' AS DOUBLE) AS valor,
           CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
                THEN try_strptime(stamp[:19], '%Y-%m-%dT%H:%M:%S') END AS wall_clock,
           CASE stamp[20] WHEN '-' THEN -1 ELSE 1 END
               * coalesce(TRY_CAST(stamp[21:22] AS INT) * 60 + TRY_CAST(stamp[24:25] AS INT), 0) AS minutes_ahead
    FROM messages
    WHERE json_type(linha, '$.id_transacao') = 'VARCHAR'
      AND json_type(linha, '$.valor_transacao') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
)
SELECT 'ledger' AS source, id_transacao, id_cliente, id_conta, data_transacao, amount::DOUBLE AS valor_transacao,
       tipo_transacao, canal_transacao, id_conta_contraparte, NULL AS dispositivo_id
FROM trusted
UNION ALL
SELECT 'api', id, linha ->> '$.id_cliente', linha ->> '$.id_conta', wall_clock - to_minutes(minutes_ahead),
       valor::VARCHAR::DECIMAL(18, 2)::DOUBLE, linha ->> '$.tipo_transacao', linha ->> '$.canal_transacao', NULL,
       linha ->> '$.dispositivo.id'
FROM typed WHERE wall_clock IS NOT NULL AND valor > 0 AND valor < 1e12
QUALIFY row_number() OVER (PARTITION BY id ORDER BY data_lote DESC, seq DESC) = 1
