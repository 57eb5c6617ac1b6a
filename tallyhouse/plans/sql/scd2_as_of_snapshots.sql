SELECT snapshot_date, id_cliente, nome_cliente, segmento_cliente, _data_inicio,
       count(*) OVER (PARTITION BY snapshot_date, id_cliente) AS n_in_force
FROM (SELECT DISTINCT * FROM clientes_legado WHERE id_cliente IS NOT NULL)
JOIN (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2023-07-01', INTERVAL 6 MONTH))::DATE AS snapshot_date)
  ON _data_inicio <= snapshot_date AND (_data_fim IS NULL OR _data_fim > snapshot_date)
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, id_cliente
    ORDER BY _data_inicio DESC, nome_cliente DESC NULLS LAST, segmento_cliente DESC NULLS LAST
) = 1
