SELECT id_cliente, nome_cliente, data_ultima_transacao AS ultima_transacao,
       DATE '2025-01-01' - ultima_transacao::DATE AS dias_sem_transacionar
FROM current_customers LEFT JOIN features USING (id_cliente)
WHERE coalesce(dias_sem_transacionar > 90, true)
