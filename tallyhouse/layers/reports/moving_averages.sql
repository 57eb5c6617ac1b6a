-- Each customer's monthly total, and its mean over their last three months with any activity.
SELECT id_cliente, mes, total_mensal,
       double(sum(total_mensal) OVER recent) / count(*) OVER recent AS media_movel_3_meses
FROM (SELECT id_cliente, trunc(date(data_transacao), 'month') AS mes, sum(valor_transacao) AS total_mensal
      FROM IDENTIFIER(:fact)
      GROUP BY ALL)
WINDOW recent AS (PARTITION BY id_cliente ORDER BY mes ROWS 2 PRECEDING)
