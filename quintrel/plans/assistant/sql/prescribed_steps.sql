WITH steps AS (
    SELECT block_id, kind, active_loop, generate_subscripts(steps, 1) AS place, unnest(steps) AS step FROM bot_blocks
)
SELECT
    action.block_id, action.kind, action.active_loop,
    action.place - 1 AS history_length, action.step.name AS expected_action,
    action.place - earlier.place AS distance, earlier.step.event AS event, earlier.step.name AS name
FROM steps AS action JOIN steps AS earlier ON earlier.block_id = action.block_id AND earlier.place < action.place
WHERE action.step.event = 'action'
