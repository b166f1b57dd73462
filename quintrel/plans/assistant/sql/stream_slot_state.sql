WITH timeline AS {{assistant/event_timeline}},
senders AS (
    SELECT
        sender_id,
        max(if(event = 'reset_slots', step, 0)) AS reset_step,
        arg_max_null(name, step) FILTER (event = 'active_loop') AS active_form,
        max(ts) AS last_ts
    FROM timeline
    GROUP BY sender_id
), filled AS (
    SELECT sender_id, list({'slot': slot, 'value': value} ORDER BY slot) AS slots, list(slot) AS names
    FROM (
        SELECT sender_id, slot, arg_max_null(value, step) AS value
        FROM timeline JOIN {{assistant/validate_slot_values}} USING (event_id) JOIN senders USING (sender_id)
        WHERE step > reset_step AND slot IS NOT NULL
        GROUP BY sender_id, slot
    )
    WHERE value IS NOT NULL
    GROUP BY sender_id
), forms AS (
    SELECT DISTINCT ON (name) name AS active_form, steps FROM bot_blocks WHERE kind = 'form' ORDER BY block_id
)
SELECT
    sender_id, coalesce(slots, []) AS slots, active_form,
    list_filter(steps, lambda step: NOT list_contains(coalesce(names, []), step.name))[1].name AS next_slot,
    last_ts
FROM senders LEFT JOIN filled USING (sender_id) LEFT JOIN forms USING (active_form)
