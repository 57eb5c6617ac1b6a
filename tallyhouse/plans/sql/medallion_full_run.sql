WITH volume AS (SELECT coalesce(sum(amount), 0)::DOUBLE FROM trusted)
SELECT 'bronze' AS layer, 'transacoes' AS table_name, count(*) AS n_rows, NULL::DOUBLE AS total_amount FROM transacoes
UNION ALL SELECT 'bronze', 'clientes', count(*), NULL FROM clientes
UNION ALL SELECT 'bronze', 'contas', count(*), NULL FROM contas
UNION ALL SELECT 'quarantine', 'transacoes', count(*), NULL FROM judged WHERE NOT is_valid
UNION ALL SELECT 'quarantine', 'clientes', count(*), NULL FROM clientes WHERE id_cliente IS NULL OR cpf IS NULL
UNION ALL SELECT 'quarantine', 'contas', count(*), NULL FROM contas WHERE id_conta IS NULL
UNION ALL SELECT 'silver', 'transacoes', count(*), (FROM volume) FROM trusted
UNION ALL SELECT 'silver', 'clientes', count(*), NULL FROM current_customers
UNION ALL SELECT 'silver', 'contas', count(*), NULL FROM current_accounts
UNION ALL SELECT 'gold', 'fact_transacoes', count(*), (FROM volume) FROM fact
UNION ALL SELECT 'gold', 'features_cliente', count(*), (FROM volume) FROM features
