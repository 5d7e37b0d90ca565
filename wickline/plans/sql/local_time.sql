SELECT symbol, timeframe, open_time, $local_text AS local_time FROM candles
