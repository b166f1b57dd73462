SELECT
    oid, position, lower(name) AS name_key, review_date, rank,
    if(rank <= 5, 'latest', 'more') AS page,
    review.name AS reviewer, review.score AS score, review.body AS body
FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(name) ORDER BY review_date DESC NULLS LAST, oid, position) AS rank
    FROM {{restaurants/review_entries}}
    WHERE name IS NOT NULL
)
