SELECT symbol, timeframe, open_time, $message AS message FROM candles WHERE rsi < 30
