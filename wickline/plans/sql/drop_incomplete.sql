SELECT * FROM candles WHERE open + high + low + close + volume + rsi IS NOT NULL AND local_time IS NOT NULL
