SELECT
    *,
    {'event': event, 'name': name} AS turn,
    row_number() OVER (PARTITION BY sender_id ORDER BY step) AS sender_place,
    row_number() OVER (PARTITION BY sender_id, session_start ORDER BY step) AS session_place
FROM (
    SELECT
        *,
        (last_value(CASE WHEN event = 'active_loop' THEN [name] END IGNORE NULLS) OVER (
            PARTITION BY sender_id ORDER BY step
        ))[1] AS active_form
    FROM {{assistant/event_timeline}}
)
WHERE event IN ('user', 'action')
