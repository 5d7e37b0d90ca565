SELECT c.symbol, c.timeframe, c.open_time, c.close / p.close AS ratio, ln(c.close / p.close) AS returns
FROM (SELECT *, open_time - duration AS prior_time FROM candles JOIN $durations USING (timeframe)) c
JOIN candles p ON p.symbol = c.symbol AND p.timeframe = c.timeframe AND p.open_time = c.prior_time
WHERE c.close > 0 AND p.close > 0
