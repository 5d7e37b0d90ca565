SELECT symbol, timeframe, open_time, rsi, local_time, $message AS message
FROM ($penultimate_candle)
JOIN $durations USING (timeframe)
ANTI JOIN $oversold_ledger USING (symbol, timeframe, open_time)
WHERE open_time + duration <= $now AND rsi < 30
