WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY id_transacao, is_valid ORDER BY data_lote DESC, seq DESC) = 1 AS is_last
    FROM judged
)
SELECT data_lote, count(*) AS n_bronze, count(*) FILTER (NOT is_valid) AS n_quarantined,
       count(*) FILTER (is_valid AND is_last) AS n_trusted, count(*) FILTER (is_valid AND NOT is_last) AS n_superseded,
       coalesce(sum(amount) FILTER (is_valid), 0)::DOUBLE AS amount_valid,
       coalesce(sum(amount) FILTER (is_valid AND is_last), 0)::DOUBLE AS amount_trusted,
       coalesce(sum(amount) FILTER (is_valid AND NOT is_last), 0)::DOUBLE AS amount_superseded
FROM placed GROUP BY data_lote
