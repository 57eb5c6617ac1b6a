SELECT id_cliente, mes, total::DOUBLE AS total_mensal,
       (sum(total) OVER recent)::DOUBLE / count(*) OVER recent AS media_movel_3_meses
FROM (SELECT id_cliente, mes, sum(amount) AS total FROM trusted GROUP BY ALL)
WINDOW recent AS (PARTITION BY id_cliente ORDER BY mes ROWS 2 PRECEDING)
