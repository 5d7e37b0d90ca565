SELECT symbol, timeframe, open_time, hour($local_clock)::INT AS local_hour,
       (isodow($local_clock) - 1)::INT AS local_weekday,
       local_hour >= 18 OR local_hour < 2 OR local_weekday >= 5 AS off_hours
FROM candles
