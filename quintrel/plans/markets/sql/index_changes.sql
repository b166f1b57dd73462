SELECT index_code, date, level - lag(level) OVER (PARTITION BY index_code ORDER BY date) AS change
FROM {{markets/index_series}}
QUALIFY change IS NOT NULL
