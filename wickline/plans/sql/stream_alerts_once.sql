SELECT symbol, timeframe, open_time, revision, rsi, $message AS message
FROM ($accepted_updates)
JOIN $durations USING (timeframe)
ANTI JOIN $oversold_ledger USING (symbol, timeframe, open_time)
WHERE open_time + duration <= submitted_ms AND rsi < 30
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, open_time ORDER BY revision) = 1
