SELECT
    report.*,
    coalesce(listed.latitude_deg, spare.latitude) AS latitude_deg,
    coalesce(listed.longitude_deg, spare.longitude) AS longitude_deg
FROM {{flights/cleaned_counts}} AS report
LEFT JOIN airports AS listed ON listed.iata_code = report.airport
LEFT JOIN (SELECT DISTINCT airport, latitude, longitude FROM airports_fallback WHERE state = ' TT') AS spare
    ON spare.airport = report.airport
