WITH periods AS (
    SELECT id_conta, data_lote AS period_start, lead(data_lote) OVER reports AS period_end,
           lead(balance) OVER reports - balance AS reported
    FROM extracts WHERE balance IS NOT NULL
    WINDOW reports AS (PARTITION BY id_conta ORDER BY data_lote)
    QUALIFY period_end IS NOT NULL
)
SELECT p.id_conta, period_start, period_end, reported::DOUBLE AS reported_change,
       coalesce(sum(effect), 0)::DOUBLE AS computed_change, (reported - coalesce(sum(effect), 0))::DOUBLE AS difference
FROM periods p LEFT JOIN trusted t ON t.id_conta = p.id_conta AND day >= period_start AND day < period_end
GROUP BY p.id_conta, period_start, period_end, reported
