WITH labelled AS {{assistant/labelled_cases}},
classes AS (SELECT actual AS label FROM labelled UNION SELECT predicted FROM labelled),
grid AS (SELECT label AS actual, unnest((SELECT list(label) FROM classes)) AS predicted FROM classes)
SELECT
    actual, predicted, count(event_id) AS cases,
    count(event_id) / nullif(sum(count(event_id)) OVER (PARTITION BY actual), 0) AS share
FROM grid LEFT JOIN labelled USING (actual, predicted)
GROUP BY actual, predicted
