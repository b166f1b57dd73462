WITH timeline AS {{assistant/event_timeline}}
SELECT
    action.event_id, action.ts, action.name AS action, earlier.name AS slot, arg_max_null(value, earlier.step) AS value
FROM (
    SELECT *, max(if(event = 'reset_slots', step, 0)) OVER (PARTITION BY sender_id ORDER BY step) AS reset_step
    FROM timeline
    QUALIFY event = 'action' AND name IN ('action_reserve_table', 'action_review_restaurant')
) AS action
LEFT JOIN (FROM timeline JOIN {{assistant/validate_slot_values}} USING (event_id)) AS earlier
    ON earlier.sender_id = action.sender_id AND earlier.step > action.reset_step AND earlier.step < action.step
GROUP BY ALL
