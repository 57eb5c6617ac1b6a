SELECT grouping(mes, segmento_cliente, canal_transacao, tipo_conta) AS rolled_up,
       mes, segmento_cliente, canal_transacao, tipo_conta,
       count(*) AS n_transactions, count(DISTINCT id_cliente) AS n_customers, sum(amount)::DOUBLE AS volume
FROM enriched
GROUP BY CUBE (mes, segmento_cliente, canal_transacao, tipo_conta)
HAVING count(*) > 0
