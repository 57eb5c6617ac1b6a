-- The minutes since the same customer's previous transaction.
-- A busy customer's rows come cut into periods by time and id, which spreads them over many tasks. The first
-- transaction of a period gets its predecessor from a summary with one row per period. Where the cuts lie does
-- not affect the result.
WITH timed AS (SELECT id_transacao, id_cliente, data_transacao, period FROM {sliced}),
periods AS (
    SELECT id_cliente, period, min(struct(data_transacao, id_transacao)) AS opener, max(data_transacao) AS last_time
    FROM timed
    WHERE period IS NOT NULL
    GROUP BY ALL
),
neighbours AS (
    SELECT id_transacao, id_cliente, data_transacao,
           lag(data_transacao) OVER (PARTITION BY id_cliente, period ORDER BY data_transacao, id_transacao) AS earlier
    FROM timed
    UNION ALL
    SELECT opener.id_transacao, id_cliente, opener.data_transacao,
           lag(last_time) OVER (PARTITION BY id_cliente ORDER BY period)
    FROM periods
),
whole_seconds AS (
    SELECT *,
           floor(CAST(data_transacao - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6)))
           - floor(CAST(earlier - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6))) AS seconds
    FROM neighbours
    WHERE earlier IS NOT NULL
)
SELECT id_transacao, id_cliente, data_transacao, earlier AS data_transacao_anterior,
       round(bigint(seconds) / 60, 2) AS minutos_desde_ultima_transacao
FROM whole_seconds
