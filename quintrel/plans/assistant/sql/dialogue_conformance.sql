WITH sessions AS (
    SELECT
        sender_id, session_start,
        list(turn ORDER BY step) AS turns,
        list(name ORDER BY step) FILTER (event = 'user') AS intents
    FROM {{assistant/session_turns}}
    GROUP BY sender_id, session_start
), tests AS (
    SELECT block_id, name AS test, steps, [step.name FOR step IN steps IF step.event = 'user'] AS intents
    FROM bot_blocks
    WHERE kind = 'test'
), compared AS (
    SELECT
        *,
        list_filter(
            generate_series(1, greatest(len(turns), len(steps))),
            lambda i: (turns[i].event = steps[i].event AND turns[i].name = steps[i].name) IS NOT TRUE
        )[1]::INTEGER AS first_miss
    FROM sessions JOIN tests USING (intents)
    WHERE list_count(intents) = len(intents)
)
SELECT
    sender_id, session_start, block_id, test, first_miss IS NULL AS passed, first_miss,
    steps[first_miss].name AS expected, turns[first_miss].name AS logged
FROM compared
