SELECT timeframe, open_time, count(*) AS symbols, count(rsi) AS rated, count(*) FILTER (rsi < 30) AS oversold,
       oversold / nullif(rated, 0) AS oversold_share, median(rsi) AS median_rsi,
       count(*) FILTER (ratio > 1) AS rising, count(*) FILTER (ratio < 1) AS falling
FROM candles JOIN timeframes USING (timeframe) LEFT JOIN ($period_returns) USING (symbol, timeframe, open_time)
GROUP BY timeframe, open_time
