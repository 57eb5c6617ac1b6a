SELECT id_transacao, id_conta, tipo_transacao, id_conta_contraparte, amount::DOUBLE AS valor_transacao, data_transacao,
       lag(id_transacao) OVER alike AS repeats_id, lag(data_transacao) OVER alike AS repeats_time
FROM trusted
WHERE id_conta IS NOT NULL AND tipo_transacao IS DISTINCT FROM 'CREDITO'
WINDOW alike AS (
    PARTITION BY id_conta, tipo_transacao, id_conta_contraparte, amount ORDER BY data_transacao, id_transacao
)
QUALIFY data_transacao < repeats_time + INTERVAL 10 MINUTE
