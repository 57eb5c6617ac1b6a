SELECT id_conta, day, count(*) AS n_transactions, sum(effect)::DOUBLE AS net_change,
       (sum(sum(effect)) OVER (PARTITION BY id_conta ORDER BY day))::DOUBLE AS closing_balance
FROM trusted WHERE id_conta IS NOT NULL GROUP BY id_conta, day
