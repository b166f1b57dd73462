SELECT
    oid,
    coalesce(len(confirmed), 0)::INTEGER AS added,
    CASE WHEN confirmed IS NULL THEN reviews ELSE list_concat(coalesce(reviews, []), confirmed) END AS reviews
FROM restaurants LEFT JOIN {{assistant/confirmed_reviews}} USING (oid)
