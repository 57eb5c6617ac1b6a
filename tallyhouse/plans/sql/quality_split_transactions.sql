SELECT seq, id_transacao, id_cliente, id_conta, data_transacao, valor_transacao, tipo_transacao, canal_transacao,
       CASE WHEN is_valid THEN 'valid' ELSE 'quarantine' END AS destination,
       CASE WHEN NOT is_valid THEN faults END AS _motivo_rejeicao
FROM judged
