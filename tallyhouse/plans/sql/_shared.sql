-- Definitions shared by all statements. Amounts are rounded from their decimal text, half-up.
WITH RECURSIVE
judged AS (
    SELECT *,
           coalesce(id_transacao IS NOT NULL AND data_transacao IS NOT NULL
                    AND valor_transacao > 0 AND valor_transacao < 1e12, false) AS is_valid,
           TRY_CAST(valor_transacao::VARCHAR AS DECIMAL(18, 2))::DECIMAL(24, 2) AS amount,
           CASE WHEN tipo_transacao = 'CREDITO' THEN amount ELSE -amount END AS effect,
           data_transacao::DATE AS day,
           date_trunc('month', data_transacao)::DATE AS mes,
           list_filter([CASE WHEN id_transacao IS NULL THEN 'id_nulo' END,
                        CASE WHEN data_transacao IS NULL THEN 'data_nula' END,
                        CASE WHEN valor_transacao <= 0 THEN 'valor_invalido' END,
                        CASE WHEN valor_transacao IS NULL OR valor_transacao >= 1e12 THEN 'valor_ilegivel' END],
                       lambda reason: reason IS NOT NULL) AS faults
    FROM transacoes
),
trusted AS (
    SELECT * FROM judged WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY id_transacao ORDER BY data_lote DESC, seq DESC) = 1
),
first_seen AS (
    SELECT * FROM judged WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY id_transacao ORDER BY data_lote, seq) = 1
),
transfers AS (SELECT * FROM trusted WHERE tipo_transacao = 'TRANSFERENCIA' AND id_conta <> id_conta_contraparte),
valid_customers AS (SELECT DISTINCT * FROM clientes WHERE id_cliente IS NOT NULL AND cpf IS NOT NULL),
current_customers AS (
    SELECT * FROM valid_customers
    QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY data_lote DESC, seq DESC) = 1
),
extracts AS (
    SELECT *, CASE WHEN abs(saldo_atual) < 1e12 THEN TRY_CAST(saldo_atual::VARCHAR AS DECIMAL(18, 2)) END AS balance
    FROM contas WHERE id_conta IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_conta, data_lote ORDER BY seq DESC) = 1
),
current_accounts AS (
    SELECT * FROM extracts QUALIFY row_number() OVER (PARTITION BY id_conta ORDER BY data_lote DESC) = 1
),
enriched AS (
    SELECT t.*, c.nome_cliente, c.segmento_cliente, a.tipo_conta, a.saldo_atual
    FROM trusted t
    LEFT JOIN current_customers c ON c.id_cliente = t.id_cliente
    LEFT JOIN current_accounts a ON a.id_conta = t.id_conta
),
fact AS (
    SELECT id_transacao, id_cliente, id_conta, data_transacao, amount::DOUBLE AS valor_transacao, tipo_transacao,
           canal_transacao, nome_cliente, segmento_cliente, tipo_conta, saldo_atual
    FROM enriched
),
features AS (
    SELECT id_cliente, count(*) AS qtde_transacoes_total, sum(amount)::DOUBLE AS volume_total_transacionado,
           sum(amount)::DOUBLE / count(*) AS ticket_medio, max(amount)::DOUBLE AS maior_transacao,
           max(data_transacao) AS data_ultima_transacao,
           count(*) FILTER (amount > 10000) AS qtde_transacoes_alto_valor
    FROM trusted GROUP BY id_cliente
),
verdicts AS (
    SELECT id_transacao, fraude AS verdict FROM analises_fraude WHERE fraude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_transacao ORDER BY data_analise DESC, id_analise DESC) = 1
),
messages AS MATERIALIZED (
    SELECT * FROM linhas_json WHERE CASE WHEN json_valid(linha) THEN json_type(linha) = 'OBJECT' END
),
month_starts AS (
    SELECT unnest(generate_series(DATE '2023-08-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS snapshot_date
)
