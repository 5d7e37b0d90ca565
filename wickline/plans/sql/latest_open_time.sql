SELECT symbol, timeframe, coalesce(max(open_time), 0) AS last_open_time
FROM (SELECT split_part(instrument, '/', 1) AS symbol, unnest(['3m', '5m', '15m', '1h', '4h', '1d', '1w']) AS timeframe
      FROM watchlist)
LEFT JOIN candles USING (symbol, timeframe)
GROUP BY symbol, timeframe
