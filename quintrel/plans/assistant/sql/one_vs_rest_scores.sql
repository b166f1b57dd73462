WITH labelled AS {{assistant/labelled_cases}}
SELECT intent, actual = intent AS positive, coalesce(confidence, 0) AS score
FROM (SELECT event_id, actual, unnest((SELECT list(DISTINCT actual) FROM labelled)) AS intent FROM labelled)
LEFT JOIN (
    SELECT event_id, intent, max(confidence) AS confidence FROM {{assistant/usable_guesses}} GROUP BY ALL
) USING (event_id, intent)
