WITH forms AS (
    SELECT
        event_id,
        coalesce(list(slot) FILTER (value IS NOT NULL), []) AS filled,
        max(value) FILTER (slot = 'restaurant_name_reservation') AS typed_name,
        max(value) FILTER (slot = 'people_number') AS people_number,
        max(value) FILTER (slot = 'date') AS date,
        max(value) FILTER (slot = 'time') AS time,
        max(value) FILTER (slot = 'allergies') AS allergies,
        max(value) FILTER (slot = 'name') AS name,
        max(value) FILTER (slot = 'phone_number') AS phone_number
    FROM {{assistant/submitted_slots}}
    WHERE action = 'action_reserve_table'
    GROUP BY event_id
), checked AS (
    SELECT
        *,
        list_filter(
            ['restaurant_name_reservation', 'people_number', 'date', 'time', 'allergies', 'name', 'phone_number'],
            lambda slot: NOT list_contains(filled, slot)
        ) AS missing
    FROM forms
)
SELECT
    event_id, len(missing) = 0 AS stored, missing, restaurant_id, restaurant.name AS restaurant_name,
    people_number, date, time, allergies, checked.name, phone_number
FROM checked LEFT JOIN {{assistant/first_restaurants}} AS restaurant ON name_key = lower(typed_name)
