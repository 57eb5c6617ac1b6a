WITH flags AS (
    SELECT verdict, [amount > 10000, amount > 50000,
                     id_cliente IS NOT NULL AND amount * count(*) OVER own > 3 * sum(amount) OVER own] AS flagged
    FROM trusted LEFT JOIN verdicts USING (id_transacao) WINDOW own AS (PARTITION BY id_cliente)
)
SELECT rule, count(*) FILTER (flagged[i]) AS n_alerts, count(*) FILTER (flagged[i] AND verdict) AS true_positives,
       count(*) FILTER (flagged[i] AND NOT verdict) AS false_positives,
       count(*) FILTER (NOT flagged[i] AND verdict) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS alert_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS alert_recall
FROM (VALUES (1, 'above_10000'), (2, 'above_50000'), (3, 'above_3x_mean')) rules (i, rule) LEFT JOIN flags ON true
GROUP BY rule
