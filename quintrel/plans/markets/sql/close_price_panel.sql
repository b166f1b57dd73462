SELECT
    date,
    coalesce(avg(close) FILTER (symbol = 'ZQA'), 0) AS zqa,
    coalesce(avg(close) FILTER (symbol = 'ZQB'), 0) AS zqb,
    coalesce(avg(close) FILTER (symbol = 'ZQC'), 0) AS zqc,
    coalesce(avg(close) FILTER (symbol = 'ZQD'), 0) AS zqd,
    coalesce(avg(close) FILTER (symbol = 'ZQE'), 0) AS zqe,
    coalesce(avg(close) FILTER (symbol = 'ZQF'), 0) AS zqf,
    coalesce(avg(close) FILTER (symbol = 'ZQG'), 0) AS zqg,
    coalesce(avg(close) FILTER (symbol = 'ZQH'), 0) AS zqh,
    coalesce(avg(close) FILTER (symbol = 'ZQI'), 0) AS zqi
FROM stock_prices
WHERE regexp_full_match(symbol, 'ZQ[A-I]') AND date >= DATE '2012-11-12' AND isfinite(close)
GROUP BY date
QUALIFY date < max(date) OVER ()
