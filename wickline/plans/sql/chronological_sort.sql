SELECT * FROM candles ORDER BY open_time, symbol, timeframe
