SELECT
    name,
    count(*) AS reviews,
    sum(review.score) / count(review.score) AS avg_score,
    row_number() OVER (ORDER BY avg_score DESC NULLS LAST, name NULLS LAST) AS rank
FROM (
    SELECT name, unnest(posted.reviews) AS review FROM restaurants JOIN {{assistant/post_reviews}} AS posted USING (oid)
)
GROUP BY name
