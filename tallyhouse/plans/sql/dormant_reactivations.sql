WITH comebacks AS (
    SELECT id_cliente, day AS return_day, lag(day) OVER (PARTITION BY id_cliente ORDER BY day) AS previous_day,
           return_day - previous_day AS idle_days
    FROM (SELECT DISTINCT id_cliente, day FROM trusted) QUALIFY idle_days > 90
)
SELECT comebacks.*, count(*) AS week_count, sum(amount)::DOUBLE AS week_amount, bool_or(amount > 10000) AS high_value
FROM comebacks JOIN trusted USING (id_cliente)
WHERE day BETWEEN return_day AND return_day + 6
GROUP BY ALL
