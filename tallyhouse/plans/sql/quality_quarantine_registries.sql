SELECT table_name, seq, record_id, data_lote,
       CASE WHEN data_lote <= '2024-01-01' THEN 'b1' WHEN data_lote <= '2024-07-01' THEN 'b2'
            ELSE 'b3' END AS _batch_id,
       list_filter([CASE WHEN record_id IS NULL THEN 'id_nulo' END, CASE WHEN lacks_cpf THEN 'cpf_nulo' END],
                   lambda reason: reason IS NOT NULL) AS _motivo_rejeicao
FROM (SELECT 'clientes' AS table_name, seq, id_cliente AS record_id, data_lote, cpf IS NULL AS lacks_cpf FROM clientes
      UNION ALL SELECT 'contas', seq, id_conta, data_lote, false FROM contas)
WHERE record_id IS NULL OR lacks_cpf
