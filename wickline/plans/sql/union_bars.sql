SELECT 'store' AS source, *, NULL::BIGINT AS fetched_ms FROM candles
UNION ALL BY NAME
SELECT 'history' AS source, pair AS symbol, timeframe, open_time, open, high, low, close, volume, fetched_ms
FROM ($page_bars)
UNION ALL BY NAME
SELECT 'stock' AS source, symbol, timeframe, epoch_ms(timestamp) AS open_time, $without_nan, fetched_ms
FROM (SELECT * REPLACE (volume::DOUBLE AS volume) FROM ($normalize_columns))
