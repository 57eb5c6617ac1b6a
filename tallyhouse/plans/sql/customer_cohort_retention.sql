WITH known AS (
    SELECT id_cliente, mes, amount, min(mes) OVER (PARTITION BY id_cliente) AS cohort
    FROM trusted WHERE id_cliente IS NOT NULL
),
grid AS (
    SELECT cohort, n_cohort,
           unnest(generate_series(cohort, (SELECT max(mes) FROM known), INTERVAL 1 MONTH))::DATE AS mes
    FROM (SELECT cohort, count(DISTINCT id_cliente) AS n_cohort FROM known GROUP BY cohort)
)
SELECT cohort, mes, date_diff('month', cohort, mes) AS months_since, n_cohort, count(DISTINCT id_cliente) AS n_active,
       n_active / n_cohort AS retention, coalesce(sum(amount), 0)::DOUBLE AS volume
FROM grid LEFT JOIN known USING (cohort, mes)
GROUP BY cohort, mes, n_cohort
