SELECT id_transacao, id_cliente, id_conta, data_transacao, amount::DOUBLE AS valor_transacao, tipo_transacao,
       canal_transacao, seq, data_lote, first_delivery
FROM trusted
JOIN (SELECT id_transacao, min(data_lote) AS first_delivery FROM judged WHERE is_valid GROUP BY ALL)
     USING (id_transacao)
