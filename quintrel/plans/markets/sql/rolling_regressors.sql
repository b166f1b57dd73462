WITH cells AS (
    SELECT date, upper(split_part(cell, '_', 2)) AS symbol, split_part(cell, '_', 1) AS measure, value
    FROM {{markets/aligned_price_panel}} UNPIVOT INCLUDE NULLS (value FOR cell IN (COLUMNS(* EXCLUDE (date))))
), rolled AS (
    SELECT
        *,
        avg(value) OVER last3 AS mean_lag3,
        avg(value) OVER last7 AS mean_lag7,
        avg(value) OVER last31 AS mean_lag31,
        avg(value) OVER last60 AS mean_lag60,
        stddev_samp(value) OVER last3 AS std_lag3,
        stddev_samp(value) OVER last7 AS std_lag7,
        stddev_samp(value) OVER last31 AS std_lag31,
        stddev_samp(value) OVER last60 AS std_lag60
    FROM cells
    WINDOW
        last3 AS (PARTITION BY symbol, measure ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
        last7 AS (PARTITION BY symbol, measure ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
        last31 AS (PARTITION BY symbol, measure ORDER BY date ROWS BETWEEN 31 PRECEDING AND 1 PRECEDING),
        last60 AS (PARTITION BY symbol, measure ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
)
SELECT
    date, symbol, measure,
    coalesce(value, avg(value) OVER (PARTITION BY symbol, measure)) AS value,
    coalesce(COLUMNS('.*_lag.*'), avg(COLUMNS('.*_lag.*')) OVER (PARTITION BY symbol, measure))::FLOAT AS "\0"
FROM rolled
