WITH entries AS MATERIALIZED {{restaurants/review_entries}},
matches AS MATERIALIZED (
    SELECT fragment, restaurants.oid
    FROM {{assistant/find_restaurant_by_fragment}} JOIN restaurants ON contains(lower(restaurants.name), fragment)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fragment ORDER BY review_date DESC NULLS LAST, oid, position) AS rank
    FROM matches JOIN entries USING (oid)
)
SELECT
    fragment, rank, if(rank <= 5, 'latest', 'more') AS page, oid, position, review_date,
    review.name AS reviewer, review.score AS score, review.body AS body
FROM ranked
