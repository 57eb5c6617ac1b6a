WITH openings AS (
    SELECT id_conta, data_lote AS day, TRY_CAST(saldo_atual::VARCHAR AS DECIMAL(18, 2)) AS effect
    FROM contas WHERE id_conta IS NOT NULL AND abs(saldo_atual) < 1e12
    QUALIFY row_number() OVER (PARTITION BY id_conta ORDER BY data_lote, seq DESC) = 1
),
days AS (
    SELECT id_conta, day, sum(sum(effect)) OVER (PARTITION BY id_conta ORDER BY day) AS balance
    FROM (FROM openings
          UNION ALL SELECT id_conta, t.day, t.effect FROM trusted t JOIN openings o USING (id_conta)
                    WHERE t.day >= o.day)
    GROUP BY id_conta, day
)
SELECT d.id_conta, min(d.day) AS first_day, sound.day AS recovered_day, min(d.balance)::DOUBLE AS lowest_balance
FROM days d ASOF LEFT JOIN (FROM days WHERE balance >= 0) sound ON sound.id_conta = d.id_conta AND d.day < sound.day
WHERE d.balance < 0
GROUP BY d.id_conta, sound.day
