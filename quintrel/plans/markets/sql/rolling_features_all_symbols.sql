SELECT
    symbol, date,
    (avg(close) OVER last3)::FLOAT AS close_mean_lag3,
    (avg(close) OVER last7)::FLOAT AS close_mean_lag7,
    (avg(close) OVER last31)::FLOAT AS close_mean_lag31,
    (avg(close) OVER last60)::FLOAT AS close_mean_lag60,
    (stddev_samp(close) OVER last3)::FLOAT AS close_std_lag3,
    (stddev_samp(close) OVER last7)::FLOAT AS close_std_lag7,
    (stddev_samp(close) OVER last31)::FLOAT AS close_std_lag31,
    (stddev_samp(close) OVER last60)::FLOAT AS close_std_lag60,
    (avg(high) OVER last3)::FLOAT AS high_mean_lag3,
    (avg(high) OVER last7)::FLOAT AS high_mean_lag7,
    (avg(high) OVER last31)::FLOAT AS high_mean_lag31,
    (avg(high) OVER last60)::FLOAT AS high_mean_lag60,
    (stddev_samp(high) OVER last3)::FLOAT AS high_std_lag3,
    (stddev_samp(high) OVER last7)::FLOAT AS high_std_lag7,
    (stddev_samp(high) OVER last31)::FLOAT AS high_std_lag31,
    (stddev_samp(high) OVER last60)::FLOAT AS high_std_lag60,
    (avg(low) OVER last3)::FLOAT AS low_mean_lag3,
    (avg(low) OVER last7)::FLOAT AS low_mean_lag7,
    (avg(low) OVER last31)::FLOAT AS low_mean_lag31,
    (avg(low) OVER last60)::FLOAT AS low_mean_lag60,
    (stddev_samp(low) OVER last3)::FLOAT AS low_std_lag3,
    (stddev_samp(low) OVER last7)::FLOAT AS low_std_lag7,
    (stddev_samp(low) OVER last31)::FLOAT AS low_std_lag31,
    (stddev_samp(low) OVER last60)::FLOAT AS low_std_lag60,
    (avg(volume) OVER last3)::FLOAT AS volume_mean_lag3,
    (avg(volume) OVER last7)::FLOAT AS volume_mean_lag7,
    (avg(volume) OVER last31)::FLOAT AS volume_mean_lag31,
    (avg(volume) OVER last60)::FLOAT AS volume_mean_lag60,
    (stddev_samp(volume) OVER last3)::FLOAT AS volume_std_lag3,
    (stddev_samp(volume) OVER last7)::FLOAT AS volume_std_lag7,
    (stddev_samp(volume) OVER last31)::FLOAT AS volume_std_lag31,
    (stddev_samp(volume) OVER last60)::FLOAT AS volume_std_lag60
FROM {{markets/daily_quotes}}
WINDOW
    last3 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    last7 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    last31 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 31 PRECEDING AND 1 PRECEDING),
    last60 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
