SELECT symbol, date, avg(close) AS close, avg(high) AS high, avg(low) AS low, avg(volume) AS volume
FROM stock_prices
WHERE symbol IS NOT NULL AND date IS NOT NULL
    AND isfinite(close) AND isfinite(high) AND isfinite(low) AND isfinite(volume)
GROUP BY symbol, date
