WITH batched AS (SELECT *, CASE WHEN data_lote >= '2024-07-01' THEN linha END AS wide FROM messages)
SELECT seq, linha ->> '$.id_transacao' AS id_transacao, linha ->> '$.id_cliente' AS id_cliente,
       linha ->> '$.id_conta' AS id_conta, linha ->> '$.tipo_transacao' AS tipo_transacao,
       wide ->> '$.dispositivo.id' AS dispositivo_id, wide ->> '$.dispositivo.sistema' AS dispositivo_sistema,
       (wide -> '$.etiquetas')::VARCHAR[] AS etiquetas, CASE WHEN wide IS NULL THEN 'b1' ELSE 'b2' END AS _batch_id
FROM batched
