-- The transactions, volume and current customers of each segment.
SELECT segmento_cliente, count(amount) AS n_transactions, zeroifnull(sum(amount)) AS volume,
       count_if(amount IS NULL) AS n_customers
FROM (
    SELECT segmento_cliente, valor_transacao AS amount FROM IDENTIFIER(:fact)
    UNION ALL
    SELECT segmento_cliente, NULL FROM IDENTIFIER(:customers) WHERE _registro_atual
)
GROUP BY segmento_cliente
