WITH $refreshed_store,
checked AS (SELECT * FROM store QUALIFY row_number() OVER ($series DESC) = 2)
SELECT symbol, timeframe, open_time, rsi, $message AS message, refreshed
FROM checked JOIN $durations USING (timeframe) ANTI JOIN $oversold_ledger USING (symbol, timeframe, open_time)
WHERE open_time + duration <= $now AND rsi < 30
