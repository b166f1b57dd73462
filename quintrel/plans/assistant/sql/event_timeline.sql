SELECT *, max(CASE WHEN opens THEN ts END) OVER (PARTITION BY sender_id ORDER BY step) AS session_start
FROM (
    SELECT
        *,
        row_number() OVER sender AS step,
        coalesce(ts > lag(ts) OVER sender + INTERVAL 60 MINUTE, true) AS opens
    FROM (SELECT DISTINCT ON (event_id) * FROM chat_events)
    WINDOW sender AS (PARTITION BY sender_id ORDER BY ts, event_id)
)
