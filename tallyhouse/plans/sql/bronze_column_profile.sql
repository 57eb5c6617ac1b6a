WITH cells AS (
    SELECT 'transacoes' AS table_name, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM transacoes) ON *)
    UNION ALL SELECT 'clientes', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM clientes) ON *)
    UNION ALL SELECT 'contas', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM contas) ON *)
),
texts AS (
    SELECT table_name, name AS column_name, value, if(value = ['DOUBLE', '-0.0'], '0.0', value[2]) AS text FROM cells
),
declared AS (
    SELECT 'transacoes' AS table_name, column_name, column_type FROM (DESCRIBE transacoes)
    UNION ALL SELECT 'clientes', column_name, column_type FROM (DESCRIBE clientes)
    UNION ALL SELECT 'contas', column_name, column_type FROM (DESCRIBE contas)
)
SELECT table_name, column_name, count(value) AS n_rows, count(value) - count(text) AS n_null,
       count(DISTINCT text) AS n_distinct,
       CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (trim(text, ' ') = '') END AS n_blank,
       CASE WHEN column_type = 'VARCHAR' THEN max(length(text)) END AS max_length
FROM declared LEFT JOIN texts USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
