WITH mature AS (SELECT * FROM candles WHERE close IS NOT NULL QUALIFY row_number() OVER ($series) > 28),
compared AS (
    SELECT symbol, timeframe, abs(s.rsi - f.rsi) AS gap, s.rsi < 30 - 1e-9 AS by_short, f.rsi < 30 - 1e-9 AS by_full
    FROM mature
    JOIN ($rsi_trailing) s USING (symbol, timeframe, open_time)
    JOIN ($rsi) f USING (symbol, timeframe, open_time)
)
SELECT symbol, timeframe, count(*) AS compared, if(avg(gap) < 1e-6, 0, avg(gap)) AS mean_gap,
       if(max(gap) < 1e-6, 0, max(gap)) AS max_gap, count(*) FILTER (by_short AND NOT by_full) AS short_only,
       count(*) FILTER (by_full AND NOT by_short) AS full_only
FROM compared GROUP BY ALL
