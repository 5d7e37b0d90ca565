PARTITION BY symbol, timeframe ORDER BY open_time
