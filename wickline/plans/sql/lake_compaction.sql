SELECT symbol, timeframe, open_time, open, high, low, close, volume, $utc_day,
       count(*) OVER (PARTITION BY symbol, timeframe, open_time) AS copies
FROM ($lake_bars)
QUALIFY $last_filed
