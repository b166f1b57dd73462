SELECT
    date,
    max(COLUMNS('close|high|low|volume')) FILTER (symbol = 'ZQA') AS "\0_zqa",
    max(COLUMNS('close|high|low|volume')) FILTER (symbol = 'ZQB') AS "\0_zqb",
    max(COLUMNS('close|high|low|volume')) FILTER (symbol = 'ZQC') AS "\0_zqc",
    max(COLUMNS('close|high|low|volume')) FILTER (symbol = 'ZQD') AS "\0_zqd",
    max(COLUMNS('close|high|low|volume')) FILTER (symbol = 'ZQE') AS "\0_zqe",
    max(COLUMNS('close|high|low|volume')) FILTER (symbol = 'ZQF') AS "\0_zqf",
    max(COLUMNS('close|high|low|volume')) FILTER (symbol = 'ZQG') AS "\0_zqg",
    max(COLUMNS('close|high|low|volume')) FILTER (symbol = 'ZQH') AS "\0_zqh",
    max(COLUMNS('close|high|low|volume')) FILTER (symbol = 'ZQI') AS "\0_zqi"
FROM {{markets/daily_quotes}}
WHERE regexp_full_match(symbol, 'ZQ[A-I]') AND date >= DATE '2012-11-12'
GROUP BY date
QUALIFY date < max(date) OVER ()
