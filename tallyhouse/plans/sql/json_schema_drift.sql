SELECT member.key AS member,
       CASE WHEN member.type = 'VARCHAR' THEN 'string' WHEN member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS n_lines, min(data_lote) AS first_delivery, max(data_lote) AS last_delivery
FROM messages, LATERAL json_each(linha) AS member
GROUP BY ALL
