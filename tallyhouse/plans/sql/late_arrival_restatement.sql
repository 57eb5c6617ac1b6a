WITH closed AS (
    SELECT j.mes, j.amount
    FROM (SELECT DISTINCT mes FROM judged WHERE is_valid) m
    JOIN judged j ON j.is_valid AND j.data_lote <= m.mes + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY m.mes, id_transacao ORDER BY data_lote DESC, seq DESC) = 1 AND j.mes = m.mes
)
SELECT mes, count(at_close) AS n_at_close, coalesce(sum(at_close), 0)::DOUBLE AS volume_at_close,
       count(at_end) AS n_final, coalesce(sum(at_end), 0)::DOUBLE AS volume_final,
       sum(coalesce(at_end, -at_close))::DOUBLE AS volume_change
FROM (SELECT mes, amount AS at_close FROM closed UNION ALL BY NAME SELECT mes, amount AS at_end FROM trusted)
GROUP BY mes
