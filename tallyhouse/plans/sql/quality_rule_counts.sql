WITH faults AS (
    SELECT 'transacoes' AS table_name, faults FROM judged
    UNION ALL
    SELECT 'clientes', if(id_cliente IS NULL, ['id_nulo'], []) || if(cpf IS NULL, ['cpf_nulo'], []) FROM clientes
    UNION ALL
    SELECT 'contas', if(id_conta IS NULL, ['id_nulo'], []) FROM contas
),
rules (table_name, rule) AS (
    VALUES ('transacoes', 'id_nulo'), ('transacoes', 'data_nula'), ('transacoes', 'valor_invalido'),
           ('transacoes', 'valor_ilegivel'), ('clientes', 'id_nulo'), ('clientes', 'cpf_nulo'), ('contas', 'id_nulo')
)
SELECT table_name, rule, count(faults) AS n_rows, count(*) FILTER (list_contains(faults, rule)) AS n_failed,
       count(*) FILTER (faults = [rule]) AS n_failed_alone
FROM rules LEFT JOIN faults USING (table_name)
GROUP BY ALL
