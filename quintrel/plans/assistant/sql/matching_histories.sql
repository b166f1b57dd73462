WITH turns AS MATERIALIZED {{assistant/session_turns}}
SELECT event_id, active_form, session_place, block_id, kind, active_loop, history_length, expected_action
FROM (
    SELECT
        sender_id, turns.sender_place + distance AS place, block_id, kind, active_loop, history_length, expected_action
    FROM turns JOIN {{assistant/prescribed_steps}} USING (event, name)
    GROUP BY ALL
    HAVING count(*) = history_length
) AS matched
JOIN turns ON turns.sender_id = matched.sender_id AND sender_place = place
