WITH binned AS (
    SELECT mes, canal_transacao, len(list_filter([10, 100, 1000, 10000, 50000], lambda edge: amount > edge)) AS bin,
           count(*) AS n
    FROM trusted GROUP BY ALL
),
shares AS (
    SELECT m.mes, m.canal_transacao, m.bin,
           coalesce(sum(n) FILTER (b.mes < '2024-01-01'), 0)::BIGINT AS n_baseline,
           (sum(n) FILTER (b.mes = m.mes))::BIGINT AS n_month,
           (coalesce(sum(n) FILTER (b.mes < '2024-01-01' AND b.bin = m.bin), 0) + 1) / (n_baseline + 6) AS earlier,
           (coalesce(sum(n) FILTER (b.mes = m.mes AND b.bin = m.bin), 0) + 1) / (n_month + 6) AS later
    FROM (SELECT DISTINCT mes, canal_transacao, unnest(range(6)) AS bin FROM binned WHERE mes >= '2024-01-01') m
    JOIN binned b ON b.canal_transacao IS NOT DISTINCT FROM m.canal_transacao
    GROUP BY m.mes, m.canal_transacao, m.bin
)
SELECT mes, canal_transacao, n_baseline, n_month, sum((later - earlier) * ln(later / earlier)) AS psi
FROM shares GROUP BY ALL
