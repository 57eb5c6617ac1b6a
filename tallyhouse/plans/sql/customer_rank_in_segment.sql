SELECT segmento_cliente, id_cliente, nome_cliente, sum(amount)::DOUBLE AS volume_total,
       dense_rank() OVER (PARTITION BY segmento_cliente ORDER BY sum(amount) DESC) AS posicao_ranking
FROM trusted JOIN current_customers USING (id_cliente)
GROUP BY segmento_cliente, id_cliente, nome_cliente
