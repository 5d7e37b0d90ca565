SELECT asset_class, instrument, timeframe, symbol, duration AS duration_ms, coalesce(newest, 0) AS last_open_time
FROM (SELECT DISTINCT asset_class, instrument, split_part(instrument, '/', 1) AS symbol,
             unnest(['3m', '5m', '15m', '1h', '4h', '1d', '1w']) AS timeframe
      FROM watchlist)
JOIN $durations USING (timeframe)
LEFT JOIN (SELECT symbol, timeframe, max(open_time) AS newest FROM candles GROUP BY ALL) USING (symbol, timeframe)
WHERE $now - last_open_time >= duration
