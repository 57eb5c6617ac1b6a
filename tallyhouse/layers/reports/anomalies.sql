-- Transactions far above their customer's mean amount, the most unusual first.
-- The limit and the rounding are decided on exact totals. The null-safe join lets Spark split a hot customer.
WITH known AS (SELECT * FROM IDENTIFIER(:fact) WHERE id_cliente IS NOT NULL),
totals AS (SELECT id_cliente AS customer, count(*) AS n, sum(valor_transacao) AS total FROM known GROUP BY ALL)
SELECT id_transacao, id_cliente, data_transacao, valor_transacao,
       double(total) / n AS media_historica,
       ((valor_transacao * n * 200 + total) DIV (total * 2)) / 100 AS fator_desvio
FROM known JOIN totals ON id_cliente <=> customer AND valor_transacao * n > total * :anomaly_factor
ORDER BY fator_desvio DESC
