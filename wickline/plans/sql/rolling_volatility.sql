WITH moved AS (
    SELECT *, ln(close / lag(close) OVER ($series)) AS r FROM candles JOIN timeframes USING (timeframe) WHERE close > 0
)
SELECT symbol, timeframe, open_time, list_stddev_samp(list(r) OVER w) * sqrt(525600 / minutes) AS volatility
FROM moved
WINDOW w AS ($series ROWS 19 PRECEDING)
QUALIFY count(r) OVER w = 20
