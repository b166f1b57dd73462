WITH forms AS (
    SELECT
        event_id, ts,
        max(value) FILTER (slot = 'restaurant_name_review') AS typed_name,
        max(value) FILTER (slot = 'name_review') AS author,
        max(value) FILTER (slot = 'score_review') AS score,
        max(value) FILTER (slot = 'review_body') AS body
    FROM {{assistant/submitted_slots}}
    WHERE action = 'action_review_restaurant'
    GROUP BY event_id, ts
)
SELECT
    oid,
    list(
        {'score': score::INTEGER, 'body': body, 'date_review': strftime(ts, '%d-%m-%Y'), 'name': author}
        ORDER BY ts, event_id
    ) AS confirmed
FROM forms JOIN {{assistant/first_restaurants}} ON name_key = lower(typed_name)
WHERE author IS NOT NULL AND score IS NOT NULL AND body IS NOT NULL
GROUP BY oid
