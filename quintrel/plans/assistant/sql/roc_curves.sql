SELECT
    *,
    true_positives / max(true_positives) OVER (PARTITION BY intent) AS tpr,
    false_positives / nullif(max(false_positives) OVER (PARTITION BY intent), 0) AS fpr
FROM (
    SELECT
        intent, score AS threshold,
        (sum(count(*) FILTER (positive)) OVER higher)::BIGINT AS true_positives,
        (sum(count(*) FILTER (NOT positive)) OVER higher)::BIGINT AS false_positives
    FROM {{assistant/one_vs_rest_scores}}
    GROUP BY intent, score
    WINDOW higher AS (PARTITION BY intent ORDER BY score DESC)
)
