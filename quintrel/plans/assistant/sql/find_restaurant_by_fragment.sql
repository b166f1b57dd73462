WITH fragments AS (
    SELECT DISTINCT lower(text) AS fragment
    FROM chat_events
    WHERE event = 'slot' AND starts_with(name, 'restaurant_name') AND text <> ''
), names AS MATERIALIZED (
    SELECT oid, lower(name) AS name_key FROM restaurants
), found AS (
    SELECT fragment, count(*) AS matches, min(oid) AS oid
    FROM fragments JOIN names ON contains(name_key, fragment)
    GROUP BY fragment
)
SELECT fragment, coalesce(matches, 0) AS matches, oid, restaurant_id, name
FROM fragments LEFT JOIN found USING (fragment) LEFT JOIN restaurants USING (oid)
