SELECT id_cliente, count(*) AS n_transactions, sum(amount)::DOUBLE / count(*) AS media_historica,
       stddev_samp(excess) AS desvio_padrao
FROM (SELECT *, amount - min(amount) OVER (PARTITION BY id_cliente) AS excess FROM trusted)
GROUP BY id_cliente
