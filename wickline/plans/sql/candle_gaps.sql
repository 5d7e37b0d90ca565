WITH neighbours AS (
    SELECT *, lag(open_time) OVER ($series) + duration AS gap_start, open_time - duration AS gap_end
    FROM candles JOIN $durations USING (timeframe)
    WHERE (open_time - 345600000) % duration = 0
)
SELECT symbol, timeframe, gap_start, gap_end, (gap_end - gap_start) // duration + 1 AS missing_bars,
       ceil(missing_bars / 700)::BIGINT AS pages
FROM neighbours WHERE gap_start <= gap_end
