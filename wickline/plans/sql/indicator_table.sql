SELECT symbol, timeframe, open_time, close, returns, z.rsi, plus_di, minus_di, adx, bb_upper, bb_lower, is_minimum
FROM candles
JOIN ($log_returns) USING (symbol, timeframe, open_time)
LEFT JOIN ($rsi_zero_seeded) z USING (symbol, timeframe, open_time)
JOIN ($directional_index) USING (symbol, timeframe, open_time)
JOIN ($adx) USING (symbol, timeframe, open_time)
JOIN ($bollinger_bands) USING (symbol, timeframe, open_time)
JOIN ($local_minimum) USING (symbol, timeframe, open_time)
