SELECT symbol, timeframe, open_time, open_time AS id, epoch_ms(open_time) AS timestamp,
       $local_clock AS timestamp_local, $utc_day, epoch_ms(open_time)::DATE AS fecha
FROM candles
