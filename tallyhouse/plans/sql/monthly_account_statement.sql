WITH calendar AS (
    SELECT id_conta, unnest(generate_series(min(mes), last_day(max(mes)), INTERVAL 1 DAY))::DATE AS day
    FROM trusted WHERE id_conta IS NOT NULL GROUP BY id_conta
),
days AS (
    SELECT id_conta, day, coalesce(sum(greatest(effect, 0)), 0) AS paid_in,
           coalesce(sum(greatest(-effect, 0)), 0) AS paid_out,
           sum(paid_in - paid_out) OVER (PARTITION BY id_conta ORDER BY day) AS balance
    FROM calendar LEFT JOIN trusted USING (id_conta, day) GROUP BY id_conta, day
)
SELECT id_conta, date_trunc('month', day)::DATE AS mes,
       arg_min(balance - paid_in + paid_out, day)::DOUBLE AS opening_balance,
       sum(paid_in)::DOUBLE AS credits, sum(paid_out)::DOUBLE AS debits,
       arg_max(balance, day)::DOUBLE AS closing_balance,
       sum(balance)::DOUBLE / count(*) AS average_daily_balance
FROM days GROUP BY ALL
