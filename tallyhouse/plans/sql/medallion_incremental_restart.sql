SELECT fact.*,
       CASE WHEN data_lote <= '2024-01-01' THEN 'b1' WHEN data_lote <= '2024-07-01' THEN 'b2' ELSE 'b3' END AS _batch_id
FROM fact JOIN trusted USING (id_transacao)
