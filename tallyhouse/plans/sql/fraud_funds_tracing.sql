WITH RECURSIVE reached AS (
    SELECT id_transacao, id_conta_contraparte AS payee, data_transacao AS t, 0::BIGINT AS hops
    FROM transfers JOIN verdicts USING (id_transacao) WHERE verdict
    UNION
    SELECT onward.id_transacao, id_conta_contraparte, data_transacao, hops + 1
    FROM reached JOIN transfers onward
      ON id_conta = payee AND data_transacao > t AND data_transacao <= t + INTERVAL 24 HOUR
)
SELECT id_transacao, id_conta, id_conta_contraparte, data_transacao, amount::DOUBLE AS valor_transacao,
       min(hops) AS hops
FROM transfers JOIN reached USING (id_transacao) GROUP BY ALL
