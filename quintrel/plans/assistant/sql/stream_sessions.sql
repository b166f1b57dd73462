SELECT
    sender_id, session_start, max(ts) AS session_end, count(*) AS events, count(*) FILTER (event = 'user') AS messages
FROM {{assistant/event_timeline}}
GROUP BY sender_id, session_start
