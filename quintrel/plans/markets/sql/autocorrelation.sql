WITH changes AS (
    SELECT
        index_code, position, points - 1 AS n, level - lag(level) OVER (PARTITION BY index_code ORDER BY date) AS change
    FROM {{markets/index_series}}
    QUALIFY change IS NOT NULL
), centred AS (
    SELECT *, change - avg(change) OVER whole AS deviation, n * var_pop(change) OVER whole AS squares
    FROM changes
    WINDOW whole AS (PARTITION BY index_code)
    QUALIFY min(change) OVER whole < max(change) OVER whole
), correlations AS (
    SELECT
        index_code, n, (later.position - earlier.position)::INTEGER AS lag,
        sum(earlier.deviation * later.deviation / earlier.squares) AS acf
    FROM centred AS earlier JOIN centred AS later USING (index_code, n)
    WHERE later.position - earlier.position BETWEEN 1 AND ceil(10 * log10(n))
    GROUP BY ALL
)
SELECT
    index_code, lag, acf,
    1.959964 * sqrt((1 + 2 * (sum(acf * acf) OVER (PARTITION BY index_code ORDER BY lag) - acf * acf)) / n) AS band
FROM correlations
