SELECT symbol, timeframe, open_time, (abs(d) + d) / 2 AS gain, (abs(d) - d) / 2 AS loss
FROM (SELECT *, close - lag(close) OVER ($series) AS d FROM candles WHERE close IS NOT NULL)
