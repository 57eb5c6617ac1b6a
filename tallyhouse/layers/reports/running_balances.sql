-- Each account's balance from zero after every transaction.
-- A busy account's rows come cut into periods by time and id, which spreads them over many tasks. Each period starts
-- from the balance that those before it left. Where the cuts lie does not affect the result.
-- The rows are distributed before their signed amounts are worked out, so that each amount is shuffled only once.
WITH entries AS (SELECT id_conta, id_transacao, data_transacao, tipo_transacao, valor_transacao, period FROM {sliced}),
periods AS (
    SELECT id_conta, period, sum(if(tipo_transacao <=> :credit, valor_transacao, -valor_transacao)) AS net
    FROM entries
    WHERE period IS NOT NULL
    GROUP BY ALL
),
with_openings AS (
    SELECT *, NULL AS opening FROM entries
    UNION ALL
    SELECT id_conta, NULL, NULL, NULL, NULL, period, sum(net) OVER (PARTITION BY id_conta ORDER BY period) - net
    FROM periods
),
booked AS (
    SELECT id_conta, id_transacao, data_transacao, tipo_transacao, valor_transacao,
           sum(coalesce(opening, if(tipo_transacao <=> :credit, valor_transacao, -valor_transacao))) OVER so_far
               AS saldo_reconstruido_momento
    FROM (SELECT * FROM with_openings DISTRIBUTE BY id_conta, period)
    WINDOW so_far AS (
        PARTITION BY id_conta, period ORDER BY data_transacao NULLS FIRST, id_transacao ROWS UNBOUNDED PRECEDING
    )
)
SELECT * FROM booked WHERE id_transacao IS NOT NULL
