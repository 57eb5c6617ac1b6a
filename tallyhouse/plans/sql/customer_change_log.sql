WITH cells AS (
    SELECT seq, id_cliente, data_alteracao, data_lote,
           unnest(['nome_cliente', 'cpf', 'segmento_cliente', 'email']) AS attribute,
           unnest([nome_cliente, cpf, segmento_cliente, email]) AS new_value
    FROM valid_customers
)
SELECT seq, id_cliente, data_alteracao, attribute, lag(new_value) OVER log AS old_value, new_value
FROM cells
WINDOW log AS (PARTITION BY id_cliente, attribute ORDER BY data_lote, seq)
QUALIFY row_number() OVER log > 1 AND old_value IS DISTINCT FROM new_value
