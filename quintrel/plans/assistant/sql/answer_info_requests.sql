SELECT
    event_id, oid IS NOT NULL AS registered, oid, name, borough, cuisine,
    address.street || ', ' || address.zipcode || ', in building ' || address.building AS address_line,
    address.coord[1] AS longitude, address.coord[2] AS latitude
FROM (
    SELECT DISTINCT event_id, lower(text) AS name_key
    FROM chat_events
    WHERE event = 'slot' AND name = 'restaurant_name_info' AND text IS NOT NULL
)
LEFT JOIN {{assistant/first_restaurants}} USING (name_key)
