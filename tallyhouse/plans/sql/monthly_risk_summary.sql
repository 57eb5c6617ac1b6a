SELECT mes AS mes_referencia, segmento_cliente, count(*) AS total_transacoes,
       count(DISTINCT id_cliente) AS total_clientes_ativos, sum(amount)::DOUBLE AS volume_financeiro_total,
       sum(amount)::DOUBLE / count(*) AS ticket_medio, count(*) FILTER (amount > 50000) AS qtd_transacoes_alta_alerta
FROM enriched GROUP BY ALL
