WITH guesses AS {{assistant/usable_guesses}}
SELECT *, if(reason IS NULL, top_intent, 'nlu_fallback') AS intent
FROM (
    SELECT
        event_id, best.intent AS top_intent, best.confidence, best.confidence - runner_up.confidence AS margin,
        CASE
            WHEN best.intent IS NULL THEN 'unranked'
            WHEN best.confidence < 0.3 THEN 'low'
            WHEN margin < 0.1 THEN 'ambiguous'
        END AS reason
    FROM (SELECT DISTINCT event_id FROM chat_events WHERE event = 'user')
    LEFT JOIN (FROM guesses WHERE place = 1) AS best USING (event_id)
    LEFT JOIN (FROM guesses WHERE place = 2) AS runner_up USING (event_id)
)
