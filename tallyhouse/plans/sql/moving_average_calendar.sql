WITH months AS (
    SELECT id_cliente, unnest(generate_series(min(mes), max(mes), INTERVAL 1 MONTH))::DATE AS mes
    FROM trusted WHERE id_cliente IS NOT NULL GROUP BY id_cliente
)
SELECT id_cliente, mes, total::DOUBLE AS total_mensal,
       (sum(total) OVER recent)::DOUBLE / count(*) OVER recent AS media_movel_3_meses
FROM (SELECT id_cliente, mes, coalesce(sum(amount), 0) AS total
      FROM months LEFT JOIN trusted USING (id_cliente, mes) GROUP BY ALL)
WINDOW recent AS (PARTITION BY id_cliente ORDER BY mes ROWS 2 PRECEDING)
