WITH RECURSIVE legs AS (
    SELECT id_transacao, 'sent' AS leg, id_conta AS payer, id_conta_contraparte AS payee, amount, data_transacao
    FROM transfers
    UNION ALL
    SELECT id_transacao, 'credited', id_conta_contraparte, id_conta, amount, data_transacao
    FROM trusted WHERE tipo_transacao = 'CREDITO' AND id_conta <> id_conta_contraparte
),
levelled AS (
    SELECT *, (payer, payee, amount, (leg = 'credited')::INT + sum(if(leg = 'sent', 1, -1))
        OVER (PARTITION BY payer, payee, amount ORDER BY data_transacao, id_transacao)) AS lane
    FROM legs
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY lane ORDER BY data_transacao, id_transacao) AS place FROM levelled
),
walked AS (
    SELECT *, NULL::VARCHAR AS partner FROM placed WHERE place = 1
    UNION ALL
    SELECT p.*,
           if(w.partner IS NULL AND p.data_transacao <= w.data_transacao + INTERVAL 168 HOURS, w.id_transacao, NULL)
    FROM walked w JOIN placed p ON p.lane = w.lane AND p.place = w.place + 1
)
SELECT id_transacao, leg, payer, payee, amount::DOUBLE AS valor_transacao, data_transacao
FROM walked
WHERE partner IS NULL AND id_transacao NOT IN (SELECT partner FROM walked WHERE partner IS NOT NULL)
