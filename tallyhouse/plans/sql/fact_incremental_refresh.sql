WITH old_transactions AS (
    SELECT * FROM judged WHERE is_valid AND data_lote <= '2024-12-01'
    QUALIFY row_number() OVER (PARTITION BY id_transacao ORDER BY data_lote DESC, seq DESC) = 1
),
old_customers AS (
    SELECT * FROM valid_customers WHERE data_lote <= '2024-12-01'
    QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY data_lote DESC, seq DESC) = 1
),
old_fact AS (
    SELECT id_transacao, t.id_cliente, t.id_conta, data_transacao, amount::DOUBLE, tipo_transacao, canal_transacao,
           nome_cliente, segmento_cliente, tipo_conta, saldo_atual
    FROM old_transactions t
    LEFT JOIN old_customers c ON c.id_cliente = t.id_cliente
    LEFT JOIN current_accounts a ON a.id_conta = t.id_conta
)
SELECT *, if(id_transacao IN (SELECT id_transacao FROM old_fact), 'updated', 'inserted') AS change
FROM (FROM fact EXCEPT FROM old_fact)
