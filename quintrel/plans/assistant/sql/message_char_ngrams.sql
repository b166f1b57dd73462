WITH sized AS (
    SELECT event_id, ' ' || word || ' ' AS padded, unnest([1, 2, 3, 4]) AS size FROM {{assistant/message_words}}
)
SELECT substr(padded, start, size) AS ngram, count(*) AS occurrences, count(DISTINCT event_id) AS messages
FROM (SELECT *, unnest(generate_series(1, length(padded) - size + 1)) AS start FROM sized)
GROUP BY ngram
