WITH daily_customers AS (
    SELECT * FROM valid_customers QUALIFY seq = max(seq) OVER (PARTITION BY id_cliente, data_lote)
)
SELECT f.* REPLACE (if(c.seq IS NULL, f.nome_cliente, c.nome_cliente) AS nome_cliente,
                    if(c.seq IS NULL, f.segmento_cliente, c.segmento_cliente) AS segmento_cliente,
                    if(a.seq IS NULL, f.tipo_conta, a.tipo_conta) AS tipo_conta,
                    if(a.seq IS NULL, f.saldo_atual, a.saldo_atual) AS saldo_atual),
       CASE WHEN c.seq IS NOT NULL THEN 'in_force'
            WHEN f.id_cliente IN (SELECT id_cliente FROM valid_customers) THEN 'latest'
            ELSE 'none' END AS customer_match,
       CASE WHEN a.seq IS NOT NULL THEN 'in_force'
            WHEN f.id_conta IN (SELECT id_conta FROM extracts) THEN 'latest' ELSE 'none' END AS account_match
FROM fact f
ASOF LEFT JOIN daily_customers c ON c.id_cliente = f.id_cliente AND f.data_transacao >= c.data_lote::TIMESTAMP
ASOF LEFT JOIN extracts a ON a.id_conta = f.id_conta AND f.data_transacao >= a.data_lote::TIMESTAMP
