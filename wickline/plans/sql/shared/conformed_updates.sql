SELECT revision, symbol, timeframe, if(open_time < 100000000000, open_time * 1000, open_time) AS open_time,
       $without_nan, if(isnan(rsi), NULL, rsi) AS rsi, local_time, submitted_ms
FROM candle_updates
