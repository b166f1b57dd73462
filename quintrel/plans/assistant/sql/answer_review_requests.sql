SELECT
    event_id,
    (row_number() OVER (PARTITION BY event_id ORDER BY review_date DESC NULLS LAST, oid, position))::INTEGER AS rank,
    oid, position, review_date,
    review.name || ' voted ' || review.score || ' in ' || review.date_review AS line,
    review.body AS body
FROM (SELECT DISTINCT event_id, text FROM chat_events WHERE event = 'slot' AND name = 'restaurant_name_review_list')
JOIN {{restaurants/review_entries}} ON lower(name) = lower(text)
QUALIFY rank <= 5
