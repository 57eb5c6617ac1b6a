SELECT id_transacao, id_cliente, data_transacao,
       count(*) OVER last_hour AS n_1h, count(*) OVER last_day AS n_24h, count(*) OVER last_month AS n_30d,
       coalesce(sum(amount) OVER last_day, 0)::DOUBLE AS amount_24h,
       coalesce(sum(amount) OVER last_month, 0)::DOUBLE AS amount_30d,
       CASE WHEN id_conta_contraparte IS NOT NULL
            THEN rank() OVER (PARTITION BY id_cliente, id_conta_contraparte ORDER BY data_transacao) = 1
       END AS new_counterparty
FROM trusted WHERE id_cliente IS NOT NULL
WINDOW own AS (PARTITION BY id_cliente ORDER BY data_transacao),
       last_hour AS (own RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       last_day AS (own RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       last_month AS (own RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
