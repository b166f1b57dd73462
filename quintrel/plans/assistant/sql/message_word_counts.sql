SELECT event_id, word, count(*)::INTEGER AS occurrences, count(*) OVER (PARTITION BY word) AS messages
FROM {{assistant/message_words}}
GROUP BY event_id, word
