WITH moved AS (SELECT *, close - lag(close) OVER ($series) AS change FROM candles WHERE close IS NOT NULL),
listed AS (
    SELECT symbol, timeframe, open_time, list(change) OVER ($series ROWS 26 PRECEDING) AS changes
    FROM moved WHERE change IS NOT NULL
),
rated AS (SELECT *, $rsi_of_changes AS rsi FROM listed WHERE len(changes) >= 14)
SELECT symbol, timeframe, open_time, len(changes)::INT AS changes, rsi FROM rated WHERE rsi IS NOT NULL
