SELECT id_cliente, nome_cliente, cpf, segmento_cliente, email,
       TIMESTAMP '2025-01-01' AS _data_inicio, NULL::TIMESTAMP AS _data_fim, true AS _registro_atual
FROM current_customers
