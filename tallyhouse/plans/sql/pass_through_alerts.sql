SELECT c.id_transacao, c.id_conta, c.data_transacao, c.amount::DOUBLE AS valor_transacao, count(*) AS n_outflows,
       sum(o.amount)::DOUBLE AS outflow_amount, min(o.data_transacao) AS first_outflow
FROM trusted c JOIN trusted o ON o.id_conta = c.id_conta
WHERE c.tipo_transacao = 'CREDITO' AND c.amount > 10000 AND o.tipo_transacao IS DISTINCT FROM 'CREDITO'
  AND o.data_transacao > c.data_transacao AND o.data_transacao <= c.data_transacao + INTERVAL 24 HOUR
GROUP BY c.id_transacao, c.id_conta, c.data_transacao, c.amount
HAVING sum(o.amount) * 10 >= c.amount * 9
