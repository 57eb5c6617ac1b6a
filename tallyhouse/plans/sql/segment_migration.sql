WITH moves AS (
    SELECT snapshot_date, id_cliente,
           last(segmento_cliente ORDER BY data_lote, seq)
               FILTER (data_lote <= snapshot_date - INTERVAL 1 MONTH) AS from_segment,
           last(segmento_cliente ORDER BY data_lote, seq) AS to_segment
    FROM month_starts JOIN valid_customers ON data_lote <= snapshot_date
    GROUP BY snapshot_date, id_cliente
    HAVING min(data_lote) <= snapshot_date - INTERVAL 1 MONTH
)
SELECT snapshot_date, from_segment, to_segment, count(*) AS n_customers FROM moves GROUP BY ALL
