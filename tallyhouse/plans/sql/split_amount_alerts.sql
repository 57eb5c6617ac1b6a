SELECT id_cliente, day, CASE WHEN tipo_transacao = 'CREDITO' THEN 'in' ELSE 'out' END AS direction,
       count(*) AS n_transactions, sum(amount)::DOUBLE AS total_amount, count(DISTINCT id_conta) AS n_accounts
FROM trusted WHERE id_cliente IS NOT NULL AND amount <= 10000
GROUP BY ALL HAVING sum(amount) > 50000
