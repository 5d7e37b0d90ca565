-- Wilder's averages over each series of `priced`, one row after another, for each `period` in it.
moves AS MATERIALIZED (
    SELECT *, row_number() OVER w - 1 AS i, close - lag(close) OVER w AS d
    FROM priced
    WINDOW w AS (PARTITION BY symbol, timeframe, period ORDER BY open_time)
),
steps AS (
    SELECT symbol, timeframe, period, i, seed::DOUBLE AS g, seed::DOUBLE AS l FROM moves WHERE i = 0
    UNION ALL
    SELECT m.symbol, m.timeframe, m.period, m.i,
           coalesce(g + (greatest(d, 0) - g) / m.period, greatest(d, 0)),
           coalesce(l + (greatest(-d, 0) - l) / m.period, greatest(-d, 0))
    FROM steps s
    JOIN moves m ON m.symbol = s.symbol AND m.timeframe = s.timeframe AND m.period = s.period AND m.i = s.i + 1
),
averaged AS (
    SELECT *, 100 * g / nullif(g + l, 0) AS strength FROM moves JOIN steps USING (symbol, timeframe, period, i)
)
