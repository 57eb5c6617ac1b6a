-- Activity, volume and alerts per month and segment, the newest and largest first.
-- The fact has one row per transaction, so a sum per customer stands in for both distinct counts.
WITH by_customer AS (
    SELECT trunc(date(data_transacao), 'month') AS mes_referencia, segmento_cliente, id_cliente,
           count(*) AS n, sum(valor_transacao) AS volume, count_if(valor_transacao > :alert_amount) AS alerts
    FROM IDENTIFIER(:fact)
    GROUP BY ALL
)
SELECT mes_referencia, segmento_cliente, sum(n) AS total_transacoes, count(id_cliente) AS total_clientes_ativos,
       sum(volume) AS volume_financeiro_total, double(sum(volume)) / sum(n) AS ticket_medio,
       sum(alerts) AS qtd_transacoes_alta_alerta
FROM by_customer
GROUP BY ALL
ORDER BY mes_referencia DESC, volume_financeiro_total DESC
