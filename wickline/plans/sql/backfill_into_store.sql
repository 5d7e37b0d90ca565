WITH RECURSIVE winners AS (
    SELECT * FROM ($page_bars)
    SEMI JOIN (SELECT min(pair) AS pair, timeframe FROM history_pages GROUP BY split_part(pair, '/', 1), timeframe)
        USING (pair, timeframe)
    WHERE open_time IS NOT NULL
    QUALIFY $last_fetched
),
priced AS (SELECT *, split_part(pair, '/', 1) AS symbol, 14 AS period, NULL AS seed FROM winners WHERE close > 0),
$wilder,
loaded AS (
    SELECT symbol, timeframe, open_time, open, high, low, close, volume, strength AS rsi, $local_text AS local_time
    FROM averaged WHERE i >= 14 AND g + l > 0
)
SELECT loaded.*, if(c.symbol IS NULL, 'inserted', 'replaced') AS action
FROM loaded LEFT JOIN candles c USING (symbol, timeframe, open_time)
UNION ALL
SELECT *, 'kept' FROM candles ANTI JOIN loaded USING (symbol, timeframe, open_time)
