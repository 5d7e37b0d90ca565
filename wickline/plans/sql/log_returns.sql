SELECT symbol, timeframe, open_time,
       CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END AS returns
FROM candles
WINDOW w AS ($series)
