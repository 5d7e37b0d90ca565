WITH whole AS (
    SELECT * FROM candles JOIN $durations USING (timeframe) WHERE open + high + low + close + volume IS NOT NULL
),
rolled AS (
    SELECT c.symbol, c.timeframe, c.open_time, f.timeframe AS finer_timeframe,
           [c.open, c.high, c.low, c.close, c.volume] AS stored,
           [arg_min(f.open, f.open_time), max(f.high), min(f.low),
            arg_max(f.close, f.open_time), sum(f.volume)] AS built
    FROM whole c
    JOIN whole f ON f.symbol = c.symbol
        AND f.timeframe = CASE c.timeframe WHEN '5m' THEN '1m' WHEN '15m' THEN '5m' WHEN '1h' THEN '15m' END
        AND f.open_time >= c.open_time AND f.open_time < c.open_time + c.duration
        AND (f.open_time - c.open_time) % f.duration = 0
    GROUP BY 1, 2, 3, 4, 5
    HAVING sum(f.duration) = max(c.duration)
)
SELECT symbol, timeframe, open_time, finer_timeframe, array_to_string(list_filter(
    ['open', 'high', 'low', 'close', 'volume'],
    lambda name, k: abs(stored[k] - built[k]) > 1e-9 * greatest(abs(stored[k]), abs(built[k]))
), ',') AS differing
FROM rolled
