WITH marked AS (
    SELECT *, verdict IS NULL AND (amount > 50000 OR amount * count(*) OVER own > 3 * sum(amount) OVER own) AS is_open
    FROM trusted LEFT JOIN verdicts USING (id_transacao)
    WHERE id_cliente IS NOT NULL
    WINDOW own AS (PARTITION BY id_cliente)
),
cases AS (
    SELECT id_cliente, count(*) FILTER (is_open) AS n_open, sum(amount) FILTER (is_open) AS total,
           min(data_transacao) FILTER (is_open) AS oldest_open,
           first(id_transacao ORDER BY amount DESC, id_transacao) FILTER (is_open) AS lead_alert,
           count(*) FILTER (verdict) AS n_confirmed
    FROM marked GROUP BY id_cliente HAVING n_open > 0
)
SELECT id_cliente, row_number() OVER (ORDER BY n_confirmed DESC, total DESC, id_cliente) AS priority, n_open,
       total::DOUBLE AS open_amount, oldest_open, lead_alert, n_confirmed
FROM cases
