WITH totals AS (SELECT id_cliente, count(*) AS n, sum(amount) AS total FROM trusted GROUP BY ALL)
SELECT id_transacao, id_cliente, data_transacao, amount::DOUBLE AS valor_transacao,
       total::DOUBLE / n AS media_historica,
       (((amount * 100)::HUGEINT * n * 1000 // (total * 100)::HUGEINT + 5) // 10) / 100 AS fator_desvio
FROM trusted JOIN totals USING (id_cliente)
WHERE amount * n > 3 * total
