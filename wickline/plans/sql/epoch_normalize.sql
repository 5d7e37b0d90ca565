SELECT revision, open_time, if(open_time < 100000000000, open_time * 1000, open_time) AS open_time_ms
FROM candle_updates
