WITH ranked AS (
    SELECT mes, segmento_cliente, id_cliente, sum(amount)::DOUBLE AS volume,
           dense_rank() OVER (league ORDER BY sum(amount) DESC) AS month_rank,
           sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER league, 0)::DOUBLE AS share
    FROM trusted JOIN current_customers USING (id_cliente)
    GROUP BY mes, segmento_cliente, id_cliente
    WINDOW league AS (PARTITION BY mes, segmento_cliente)
)
SELECT r.*, p.month_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.id_cliente = r.id_cliente AND p.mes + INTERVAL 1 MONTH = r.mes
WHERE r.month_rank <= 10
