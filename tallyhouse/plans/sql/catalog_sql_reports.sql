SELECT 1::BIGINT AS report, count(DISTINCT (id_cliente, mes)) AS n_rows FROM trusted
UNION ALL SELECT 2, count(*) FROM (
    SELECT 1 FROM trusted WHERE id_cliente IS NOT NULL
    WINDOW own AS (PARTITION BY id_cliente) QUALIFY amount * count(*) OVER own > 3 * sum(amount) OVER own)
UNION ALL SELECT 3, count(*) - count(DISTINCT [id_cliente]) FROM trusted
UNION ALL SELECT 4, count(*) FROM current_customers SEMI JOIN trusted USING (id_cliente)
UNION ALL SELECT 5, count(*) FROM current_customers
          ANTI JOIN (FROM trusted WHERE day >= '2024-10-03') USING (id_cliente)
UNION ALL SELECT 6, count(*) FROM trusted
UNION ALL SELECT 7, count(DISTINCT (mes, segmento_cliente)) FROM enriched
