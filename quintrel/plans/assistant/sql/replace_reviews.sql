SELECT
    oid,
    confirmed IS NOT NULL AS replaced,
    if(confirmed IS NULL, 0, coalesce(len(restaurants.reviews), 0))::INTEGER AS dropped,
    coalesce(confirmed, restaurants.reviews) AS reviews
FROM restaurants LEFT JOIN {{assistant/confirmed_reviews}} USING (oid)
