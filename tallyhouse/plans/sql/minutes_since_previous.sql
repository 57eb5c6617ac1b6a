SELECT id_transacao, id_cliente, data_transacao,
       lag(data_transacao) OVER (PARTITION BY id_cliente ORDER BY data_transacao, id_transacao)
           AS data_transacao_anterior,
       round(date_diff('second', data_transacao_anterior, data_transacao) / 60, 2) AS minutos_desde_ultima_transacao
FROM trusted
QUALIFY data_transacao_anterior IS NOT NULL
