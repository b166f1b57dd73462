WITH recalled AS (
    SELECT
        *,
        last_value(CASE WHEN event = 'user' THEN [text] END IGNORE NULLS) OVER sender AS message,
        last_value(
            CASE
                WHEN event = 'reset_slots' THEN [NULL]
                WHEN event = 'slot' AND name = 'cache_phone_number' THEN [text]
            END
            IGNORE NULLS
        ) OVER sender AS remembered
    FROM {{assistant/event_timeline}}
    WINDOW sender AS (PARTITION BY sender_id ORDER BY step)
), requests AS (
    SELECT
        event_id, ts,
        if(name = 'action_get_active_reservations', 'active', 'past') AS status,
        coalesce(nullif(regexp_extract(message[1], '\d{10}'), ''), if(status = 'past', remembered[1], NULL))
            AS phone_number
    FROM recalled
    WHERE event = 'action' AND name IN ('action_get_active_reservations', 'action_get_past_reservations')
)
SELECT
    event_id, requests.status, requests.phone_number,
    count(booking_date) AS bookings, min(booking_date) AS first_date, max(booking_date) AS last_date
FROM requests
LEFT JOIN {{restaurants/reservations_by_status}} AS booking
    ON booking.phone_number = requests.phone_number AND (booking_date::TIMESTAMP >= ts) = (requests.status = 'active')
GROUP BY ALL
