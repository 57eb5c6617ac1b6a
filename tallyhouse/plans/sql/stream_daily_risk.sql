SELECT day, canal_transacao, count(*) AS n_transactions, sum(amount)::DOUBLE AS volume,
       count(*) FILTER (amount > 50000) AS n_high_alert
FROM first_seen WHERE data_lote - day <= 7 GROUP BY ALL
