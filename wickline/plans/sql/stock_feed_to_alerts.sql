WITH RECURSIVE watched AS (
    SELECT DISTINCT instrument AS symbol, timeframe, duration FROM watchlist, $durations WHERE asset_class = 'stock'
),
stale AS (
    SELECT symbol, timeframe FROM watched LEFT JOIN candles USING (symbol, timeframe)
    GROUP BY ALL HAVING coalesce(max(open_time + duration), 0) <= $now
),
newest AS (
    SELECT ticker AS symbol, timeframe, max((fetched_ms, download_id))[2] AS download_id
    FROM stock_feed WHERE fetched_ms <= $now GROUP BY ALL
),
-- The averages follow the rows of a download, so its row numbers stand in for open times.
priced AS (
    SELECT *, row_no AS open_time, 14 AS period, NULL AS seed
    FROM ($stock_bars) SEMI JOIN newest USING (symbol, timeframe, download_id) SEMI JOIN stale USING (symbol, timeframe)
),
$wilder,
fresh AS (
    SELECT symbol, timeframe, open_time, open, high, low, close, volume, strength AS rsi, $local_text AS local_time
    FROM (SELECT * REPLACE (epoch_ms(timestamp) AS open_time, volume::DOUBLE AS volume) FROM averaged)
    WHERE i >= 14 AND g + l > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, open_time ORDER BY row_no DESC) = 1
),
refreshed AS MATERIALIZED (
    SELECT * FROM fresh
    UNION ALL
    SELECT * FROM candles SEMI JOIN watched USING (symbol, timeframe)
    ANTI JOIN fresh USING (symbol, timeframe, open_time)
)
SELECT refreshed.*, message
FROM refreshed
LEFT JOIN (WITH candles AS (FROM refreshed) FROM ($rsi_alerts)) USING (symbol, timeframe, open_time)
