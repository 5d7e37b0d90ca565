SELECT * FROM candles WHERE rsi < 30
