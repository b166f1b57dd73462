WITH trended AS (
    SELECT
        index_code, date, position, level, position % 5 AS phase,
        CASE WHEN count(*) OVER week = 5 THEN avg(level) OVER week END AS trend
    FROM {{markets/index_series}}
    WHERE points >= 10
    WINDOW week AS (PARTITION BY index_code ORDER BY date ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
), phases AS (
    SELECT index_code, phase, avg(level - trend) - avg(avg(level - trend)) OVER (PARTITION BY index_code) AS seasonal
    FROM trended
    GROUP BY index_code, phase
)
SELECT index_code, date, position, level, trend, seasonal, level - trend - seasonal AS residual
FROM trended JOIN phases USING (index_code, phase)
