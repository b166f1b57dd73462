WITH entries AS MATERIALIZED {{restaurants/review_entries}},
matches AS MATERIALIZED (
    SELECT fragment, restaurants.oid
    FROM {{assistant/find_restaurant_by_fragment}} JOIN restaurants ON contains(lower(restaurants.name), fragment)
)
SELECT
    fragment,
    (row_number() OVER (PARTITION BY fragment ORDER BY review_date DESC NULLS LAST, oid, position))::INTEGER AS rank,
    oid, position, review_date,
    review.name || ' voted ' || review.score || ' in ' || review.date_review AS line,
    review.body AS body
FROM matches JOIN entries USING (oid)
QUALIFY rank <= 5
