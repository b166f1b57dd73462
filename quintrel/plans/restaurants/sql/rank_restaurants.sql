SELECT *, if(rank <= 10, 'top', 'more') AS page
FROM (
    SELECT
        name,
        count(*) AS reviews,
        sum(review.score) / count(review.score) AS avg_score,
        row_number() OVER (ORDER BY avg_score DESC NULLS LAST, name NULLS LAST) AS rank
    FROM {{restaurants/review_entries}}
    GROUP BY name
)
