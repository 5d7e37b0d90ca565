SELECT symbol, timeframe, open_time, duration AS duration_ms FROM candles LEFT JOIN $durations USING (timeframe)
