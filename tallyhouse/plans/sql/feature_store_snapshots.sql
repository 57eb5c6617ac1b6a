SELECT snapshot_date, id_cliente, count(*) AS qtde_transacoes_total, sum(amount)::DOUBLE AS volume_total_transacionado,
       sum(amount)::DOUBLE / count(*) AS ticket_medio, max(amount)::DOUBLE AS maior_transacao,
       max(data_transacao) AS data_ultima_transacao, count(*) FILTER (amount > 10000) AS qtde_transacoes_alto_valor,
       snapshot_date - max(day) AS days_idle
FROM month_starts JOIN trusted ON day < snapshot_date
WHERE id_cliente IS NOT NULL
GROUP BY snapshot_date, id_cliente
