WITH legs AS (
    SELECT id_transacao, id_conta AS payer, id_conta_contraparte AS payee, data_transacao AS t
    FROM transfers WHERE amount > 10000
),
trips AS (
    SELECT a.id_transacao, 2 AS n_hops, b.t AS returned_at
    FROM legs a JOIN legs b ON b.payer = a.payee AND b.payee = a.payer AND b.t > a.t
    UNION ALL
    SELECT a.id_transacao, 3, c.t
    FROM legs a JOIN legs b ON b.payer = a.payee AND b.t > a.t
    JOIN legs c ON c.payer = b.payee AND c.payee = a.payer AND c.t > b.t
)
SELECT id_transacao, id_conta, id_conta_contraparte, data_transacao, amount::DOUBLE AS valor_transacao,
       n_hops::BIGINT AS n_hops, returned_at
FROM transfers JOIN trips USING (id_transacao)
WHERE returned_at <= data_transacao + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY id_transacao ORDER BY n_hops, returned_at) = 1
