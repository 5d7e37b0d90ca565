fresh AS (
    SELECT s.symbol, c.timeframe, open_time, open, high, low, close, volume, rsi, local_time
    FROM ($poll_candles) c
    SEMI JOIN ($newest_polls) USING (poll_id)
    JOIN ($stale_series) s ON s.instrument = c.pair AND s.timeframe = c.timeframe AND s.asset_class = 'crypto'
    JOIN (SELECT instrument, min(entry_no) AS entry_no FROM watchlist WHERE asset_class = 'crypto' GROUP BY ALL) w
        ON w.instrument = c.pair
    QUALIFY rank() OVER (PARTITION BY s.symbol, c.timeframe ORDER BY entry_no) = 1
),
store AS (
    SELECT *, true AS refreshed FROM fresh
    UNION ALL
    SELECT *, false FROM candles ANTI JOIN fresh USING (symbol, timeframe, open_time)
)
