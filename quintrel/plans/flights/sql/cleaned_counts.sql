WITH typed AS (
    SELECT
        try_cast(trunc(try_cast(year AS DOUBLE)) AS INTEGER) AS year,
        try_cast(trunc(try_cast(month AS DOUBLE)) AS INTEGER) AS month,
        carrier,
        if(carrier_name = 'ExpressJet Airlines LLC', 'ExpressJet Airlines Inc.', carrier_name) AS carrier_name,
        airport,
        trim(string_split(airport_name, ':')[2], ' ') AS bare_name,
        try_cast(trunc(try_cast(arr_flights AS DOUBLE)) AS INTEGER) AS arr_flights,
        try_cast(trunc(try_cast(arr_del15 AS DOUBLE)) AS INTEGER) AS arr_del15,
        try_cast(trunc(try_cast(arr_cancelled AS DOUBLE)) AS INTEGER) AS arr_cancelled,
        try_cast(trunc(try_cast(arr_diverted AS DOUBLE)) AS INTEGER) AS arr_diverted,
        arr_delay AS min_delay,
        carrier_delay,
        weather_delay,
        trim(string_split(string_split(airport_name, ':')[1], ',')[1], ' ') AS written_city,
        trim(string_split(string_split(airport_name, ',')[2], ':')[1], ' ') AS written_state
    FROM flight_delays
)
SELECT
    year, month, carrier, carrier_name, airport, bare_name AS airport_name,
    arr_flights, arr_del15, arr_cancelled, arr_diverted, min_delay, carrier_delay, weather_delay,
    try_cast(arr_flights::BIGINT - arr_del15 - arr_diverted - arr_cancelled AS INTEGER) AS arr_ontime,
    string_split(if(written_city = 'Adak Island', 'Adak', written_city), '/')[1] AS city,
    CASE city WHEN 'Guam' THEN 'GU' WHEN 'Pago Pago' THEN 'AS' WHEN 'Saipan' THEN 'MP' ELSE written_state END AS state,
    CASE WHEN state IN ('PR', 'VI', 'GU', 'AS', 'MP') THEN state ELSE 'US' END AS country,
    'Q' || ceil(month / 3)::BIGINT AS quarter
FROM typed
WHERE arr_flights IS NOT NULL
