WITH RECURSIVE large AS (SELECT * FROM transfers WHERE amount > 50000),
links AS (SELECT id_conta AS a, id_conta_contraparte AS b FROM large
          UNION SELECT id_conta_contraparte, id_conta FROM large),
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b),
members AS (SELECT a AS id_conta, min(b) AS network_id FROM reach GROUP BY a)
SELECT id_conta, network_id, count(*) OVER (PARTITION BY network_id) AS n_accounts, n_transfers, volume
FROM members
JOIN (SELECT network_id, count(*) AS n_transfers, sum(amount)::DOUBLE AS volume
      FROM members JOIN large USING (id_conta) GROUP BY ALL) USING (network_id)
