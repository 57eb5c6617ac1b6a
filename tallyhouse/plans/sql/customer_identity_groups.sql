WITH RECURSIVE holders AS (
    SELECT id_cliente, regexp_replace(cpf, '[^0-9]', '', 'g') AS key FROM current_customers WHERE length(key) = 11
    UNION ALL
    SELECT id_cliente, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM current_customers WHERE contains(email, '@')
),
reach AS (
    SELECT id_cliente, key FROM holders
    UNION
    SELECT reach.id_cliente, other.key
    FROM reach JOIN holders via ON via.key = reach.key JOIN holders other ON other.id_cliente = via.id_cliente
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT c.id_cliente, coalesce(min(holders.id_cliente), c.id_cliente) AS group_id
      FROM current_customers c
      LEFT JOIN reach ON reach.id_cliente = c.id_cliente LEFT JOIN holders ON holders.key = reach.key
      GROUP BY c.id_cliente)
