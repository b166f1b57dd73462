SELECT
    event_id, name AS logged_action, block_id, expected_action,
    CASE WHEN block_id IS NOT NULL THEN coalesce(name = expected_action, false) END AS conforms
FROM (SELECT DISTINCT event_id, name FROM chat_events WHERE event = 'action')
LEFT JOIN (
    SELECT DISTINCT ON (event_id) *
    FROM {{assistant/matching_histories}}
    WHERE kind = 'rule'
        AND (active_loop IS NULL OR if(active_loop = 'none', active_form IS NULL, active_loop = active_form))
    ORDER BY history_length DESC, block_id
) USING (event_id)
