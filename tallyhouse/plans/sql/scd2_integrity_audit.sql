WITH versions AS MATERIALIZED (
    SELECT *, coalesce(_data_fim, 'infinity'::TIMESTAMP) AS ends, row_number() OVER () AS id
    FROM (SELECT *, count(*) AS copies FROM clientes_legado WHERE id_cliente IS NOT NULL GROUP BY ALL)
),
covering AS (SELECT * FROM versions WHERE ends > _data_inicio),
placed AS (
    SELECT v.id,
           bool_or(o.id <> v.id AND o._data_inicio < v.ends AND v._data_inicio < o.ends) AS overlapping,
           max(o.ends) FILTER (o._data_inicio < v._data_inicio) < any_value(v._data_inicio) AS after_gap
    FROM covering v JOIN covering o USING (id_cliente)
    GROUP BY v.id
)
SELECT id_cliente, count(*) AS n_versions, sum(copies - 1)::BIGINT AS n_repeats,
       count(*) FILTER (_registro_atual) AS n_current,
       count(*) FILTER (_registro_atual = (_data_fim IS NOT NULL)) AS n_flag_conflicts,
       count(*) FILTER (ends <= _data_inicio) AS n_empty, count(*) FILTER (overlapping) AS n_overlapping,
       count(DISTINCT _data_inicio) FILTER (after_gap) AS n_gaps,
       n_current = 1 AND n_repeats + n_flag_conflicts + n_empty + n_overlapping + n_gaps = 0 AS sound
FROM versions LEFT JOIN placed USING (id)
GROUP BY id_cliente
