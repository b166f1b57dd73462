SELECT
    index_code, date,
    -- The mean of copies is their value, which floating-point summing can miss in the last bit.
    if(min(level) = max(level), min(level), avg(level)) AS level,
    (row_number() OVER (PARTITION BY index_code ORDER BY date) - 1)::INTEGER AS position,
    count(*) OVER (PARTITION BY index_code) AS points
FROM index_prices
WHERE index_code IS NOT NULL AND date IS NOT NULL AND isfinite(level)
GROUP BY index_code, date
