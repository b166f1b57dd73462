SELECT
    event_id, actual, guess.name AS intent, guess.confidence AS confidence,
    row_number() OVER (PARTITION BY event_id ORDER BY guess.confidence DESC, guess.name) AS place
FROM (
    SELECT event_id, name AS actual, unnest(intent_ranking) AS guess
    FROM (SELECT DISTINCT ON (event_id) * FROM chat_events WHERE event = 'user')
)
WHERE guess.name IS NOT NULL AND isfinite(guess.confidence)
