SELECT
    intent,
    count(*) FILTER (positive) AS positives,
    count(*) FILTER (NOT positive) AS negatives,
    (sum(middle_rank) FILTER (positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT
        *,
        rank() OVER (PARTITION BY intent ORDER BY score) + (count(*) OVER (PARTITION BY intent, score) - 1) / 2
            AS middle_rank
    FROM {{assistant/one_vs_rest_scores}}
)
GROUP BY intent
