SELECT symbol, d.timeframe, c.open_time - (c.open_time - 345600000) % duration AS open_time,
       arg_min(open, c.open_time) AS open, max(high) AS high, min(low) AS low, arg_max(close, c.open_time) AS close,
       sum(coalesce(volume, 0)) AS volume, count(*) AS bars, count(*) = max(minutes) AS complete
FROM candles c JOIN $durations d ON d.timeframe <> c.timeframe
WHERE c.timeframe = '1m' AND c.open_time % 60000 = 0 AND open + high + low + close IS NOT NULL
GROUP BY 1, 2, 3
