WITH distinct_rows AS (
    SELECT seq, data_lote, id_transacao, count(*) AS copies,
           (id_cliente, id_conta, data_transacao, valor_transacao, tipo_transacao, canal_transacao,
            id_conta_contraparte, descricao) AS content
    FROM transacoes GROUP BY ALL
),
kinds AS (
    SELECT *, CASE WHEN id_transacao IS NULL THEN 'no id' WHEN row_number() OVER log = 1 THEN 'new'
                   WHEN lag(content) OVER log IS DISTINCT FROM content THEN 'corrected' ELSE 'resent' END AS kind
    FROM distinct_rows WINDOW log AS (PARTITION BY id_transacao ORDER BY data_lote, seq)
)
SELECT data_lote, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_repeats,
       count(*) FILTER (kind = 'no id') AS n_without_id, count(*) FILTER (kind = 'new') AS n_new,
       count(*) FILTER (kind = 'resent') AS n_resent, count(*) FILTER (kind = 'corrected') AS n_corrected
FROM kinds GROUP BY data_lote
