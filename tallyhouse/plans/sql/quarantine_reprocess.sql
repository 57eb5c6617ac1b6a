WITH rejudged AS (
    SELECT DISTINCT seq, data_lote, id_transacao, valor_transacao, is_valid,
           id_transacao IS NOT NULL AND data_transacao IS NOT NULL
           AND coalesce(valor_transacao <> 0 AND abs(valor_transacao) < 1e12, false) AS passes
    FROM judged
)
SELECT r.seq, r.id_transacao, r.valor_transacao,
       CASE WHEN NOT r.passes THEN 'held' WHEN r.seq <> winner.seq THEN 'superseded' ELSE 'released' END AS outcome,
       CASE WHEN outcome = 'released' THEN trusted.seq END AS replaces_seq
FROM rejudged r
LEFT JOIN (SELECT id_transacao, arg_max(seq, (data_lote, seq)) AS seq FROM rejudged WHERE passes GROUP BY 1) winner
       ON winner.id_transacao = r.id_transacao
LEFT JOIN trusted ON trusted.id_transacao = r.id_transacao
WHERE NOT r.is_valid
