SELECT symbol, timeframe, open_time, if(count(close) OVER w = 20, min(close) OVER w, NULL) AS rolling_low,
       coalesce(close = rolling_low, false) AS is_minimum
FROM candles
WINDOW w AS ($series ROWS 19 PRECEDING)
