WITH deliveries AS (
    SELECT table_name, data_lote, count(*) AS n_rows, count(*) FILTER (bad) AS n_rejected
    FROM (SELECT 'transacoes' AS table_name, data_lote, NOT is_valid AS bad FROM judged
          UNION ALL SELECT 'clientes', data_lote, id_cliente IS NULL OR cpf IS NULL FROM clientes
          UNION ALL SELECT 'contas', data_lote, id_conta IS NULL FROM contas)
    GROUP BY ALL
)
SELECT *, n_rejected / n_rows AS reject_rate, sum(n_rejected) OVER earlier / sum(n_rows) OVER earlier AS baseline_rate,
       coalesce(n_rejected * sum(n_rows) OVER earlier > 3 * n_rows * sum(n_rejected) OVER earlier, false) AS alert
FROM deliveries
WINDOW earlier AS (PARTITION BY table_name ORDER BY data_lote ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
