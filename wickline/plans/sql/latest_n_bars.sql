SELECT symbol, timeframe, open_time, (row_number() OVER ($series DESC))::INT AS recency, open, high, low, close, volume,
       open_time + duration AS close_time, $now >= close_time AS is_final
FROM candles LEFT JOIN $durations USING (timeframe)
QUALIFY recency <= 30
