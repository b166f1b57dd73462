WITH parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') THEN try_cast(date AS DATE) END AS booking_date,
        CASE WHEN regexp_full_match(people_number, '\d{1,9}') THEN try_cast(people_number AS INTEGER) END AS people,
        CASE
            WHEN booking_date IS NULL THEN 'undated'
            WHEN booking_date::TIMESTAMP >= TIMESTAMP '2023-07-20 12:00:00' THEN 'active'
            ELSE 'past'
        END AS status
    FROM reservations
)
SELECT
    oid, phone_number, booking_date, status,
    CASE WHEN phone_number IS NOT NULL THEN count(*) OVER (PARTITION BY phone_number, status) END AS same_status,
    people,
    name || ' reserved for ' || people || if(people > 1, ' people', ' person') || ', on ' || date || ' at ' || time
        || ' at the ''' || restaurant_name || ''' restaurant' AS line
FROM parsed
