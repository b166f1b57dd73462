SELECT
    (3 - grouping(country) - grouping(state) - grouping(city))::INTEGER AS place_level,
    (2 - grouping(year) - grouping(quarter))::INTEGER AS time_level,
    country, state, city, year, quarter,
    count(*) AS reports,
    sum(arr_flights)::BIGINT AS flights,
    sum(arr_del15)::BIGINT AS delayed,
    sum(arr_cancelled)::BIGINT AS cancelled,
    sum(arr_diverted)::BIGINT AS diverted,
    sum(arr_ontime)::BIGINT AS ontime
FROM {{flights/cleaned_counts}}
GROUP BY ROLLUP (country, state, city), ROLLUP (year, quarter)
HAVING count(*) > 0
