-- Current customers who have been idle for too long, or have never transacted.
-- The fact is reduced to one row per customer before it meets the customers.
WITH activity AS (
    SELECT id_cliente, max(data_transacao) AS ultima_transacao FROM IDENTIFIER(:fact) GROUP BY ALL
)
SELECT id_cliente, nome_cliente, ultima_transacao,
       bigint(datediff(:as_of, date(ultima_transacao))) AS dias_sem_transacionar
FROM IDENTIFIER(:customers) LEFT JOIN activity USING (id_cliente)
WHERE _registro_atual AND (date(ultima_transacao) >= date_sub(:as_of, :inactive_days)) IS NOT TRUE
