WITH labelled AS {{assistant/labelled_cases}},
counted AS (
    SELECT
        label,
        (SELECT count(*) FROM labelled WHERE actual = label) AS support,
        (SELECT count(*) FROM labelled WHERE predicted = label) AS predictions,
        (SELECT count(*) FROM labelled WHERE actual = label AND predicted = label) AS hits
    FROM (SELECT actual AS label FROM labelled UNION SELECT predicted FROM labelled)
), classes AS (
    SELECT
        *,
        if(hits = 0, 0, hits / predictions) AS precision,
        if(hits = 0, 0, hits / support) AS recall,
        2 * hits / (support + predictions) AS f1
    FROM counted
)
SELECT 'class' AS scope, label, precision, recall, f1, support FROM classes
UNION ALL
SELECT 'macro', '', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes HAVING count(*) > 0
UNION ALL
SELECT
    'weighted', '', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes HAVING count(*) > 0
UNION ALL
SELECT 'accuracy', '', share, share, share, total
FROM (SELECT avg((actual = predicted)::INTEGER) AS share, count(*) AS total FROM labelled)
WHERE total > 0
