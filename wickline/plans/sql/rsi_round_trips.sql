WITH marked AS (
    SELECT *, min(open_time) FILTER (rsi > 70) OVER ($series DESC) AS exit_time
    FROM candles WHERE close > 0 AND rsi IS NOT NULL
),
held AS (
    SELECT * FROM marked
    QUALIFY open_time >= min(open_time) FILTER (rsi < 30) OVER (PARTITION BY symbol, timeframe, exit_time)
)
SELECT symbol, timeframe, min(open_time) AS entry_time, arg_min(close, open_time) AS entry_close, exit_time,
       max(close) FILTER (open_time = exit_time) AS exit_close, ln(exit_close / entry_close) AS returns,
       min(close) AS lowest_close
FROM held GROUP BY symbol, timeframe, exit_time
