SELECT
    *,
    CASE
        WHEN regexp_full_match(review.date_review, '\d{4}-\d\d-\d\d') THEN try_strptime(review.date_review, '%Y-%m-%d')
        WHEN regexp_full_match(review.date_review, '\d\d-\d\d-\d{4}') THEN try_strptime(review.date_review, '%d-%m-%Y')
    END::DATE AS review_date
FROM (
    SELECT oid, name, (generate_subscripts(reviews, 1) - 1)::INTEGER AS position, unnest(reviews) AS review
    FROM restaurants
)
