WITH RECURSIVE steps AS (
    SELECT id_cliente, count(*) AS n_all, count(*) AS n, sum(amount) AS total, max(amount) AS largest, 0::BIGINT AS step
    FROM trusted WHERE id_cliente IS NOT NULL GROUP BY id_cliente
    UNION ALL
    SELECT id_cliente, n_all, count(*), sum(amount), max(amount), step + 1
    FROM steps JOIN trusted USING (id_cliente)
    WHERE largest * n > 3 * total AND amount <= largest AND amount * n <= 3 * total
    GROUP BY id_cliente, n_all, step
)
SELECT id_cliente, n AS n_kept, n_all - n AS n_removed, total::DOUBLE / n AS baseline_mean, largest::DOUBLE AS max_kept,
       step AS n_rounds
FROM steps QUALIFY step = max(step) OVER (PARTITION BY id_cliente)
