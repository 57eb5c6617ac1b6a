WITH daily_customers AS (
    SELECT * FROM valid_customers QUALIFY seq = max(seq) OVER (PARTITION BY id_cliente, data_lote)
),
customer_versions AS (
    SELECT id_cliente, data_lote, {'name': nome_cliente, 'segment': segmento_cliente} AS content FROM daily_customers
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id_cliente ORDER BY data_lote)
),
account_versions AS (
    SELECT id_conta, data_lote, {'type': tipo_conta, 'balance': saldo_atual} AS content FROM extracts
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id_conta ORDER BY data_lote)
)
SELECT id_transacao, id_cliente, id_conta, data_transacao, amount::DOUBLE AS valor_transacao, tipo_transacao,
       canal_transacao,
       (SELECT nullif(count(*), 0) FROM customer_versions c WHERE c.id_cliente = t.id_cliente AND c.data_lote <= t.day)
           AS versao_cliente,
       (SELECT nullif(count(*), 0) FROM account_versions a WHERE a.id_conta = t.id_conta AND a.data_lote <= t.day)
           AS versao_conta
FROM trusted t
