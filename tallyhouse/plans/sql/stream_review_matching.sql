SELECT DISTINCT id_analise, seq, id_transacao, id_cliente, data_transacao, valor_transacao, data_analise, fraude
FROM judged JOIN analises_fraude USING (id_transacao)
WHERE is_valid AND fraude IS NOT NULL AND data_analise BETWEEN data_transacao AND data_transacao + INTERVAL 720 HOUR
