SELECT id_conta, id_transacao, data_transacao, tipo_transacao, amount::DOUBLE AS valor_transacao,
       (sum(effect) OVER (PARTITION BY id_conta ORDER BY data_transacao, id_transacao))::DOUBLE
           AS saldo_reconstruido_momento
FROM trusted
