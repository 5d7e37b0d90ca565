SELECT symbol, timeframe, open_time, rsi, $now - open_time - duration AS overdue_ms
FROM candles JOIN $durations USING (timeframe) ANTI JOIN $oversold_ledger USING (symbol, timeframe, open_time)
WHERE open_time + duration <= $now AND rsi < 30
