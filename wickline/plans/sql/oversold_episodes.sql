WITH marked AS (
    SELECT *, min(open_time) FILTER (rsi >= 30) OVER ($series DESC) AS recovery_time FROM candles WHERE rsi IS NOT NULL
)
SELECT symbol, timeframe, min(open_time) AS start_time, max(open_time) AS end_time, count(*) AS bars,
       min(rsi) AS min_rsi, first(open_time ORDER BY rsi, open_time) AS trough_time, recovery_time
FROM marked WHERE rsi < 30 GROUP BY ALL
