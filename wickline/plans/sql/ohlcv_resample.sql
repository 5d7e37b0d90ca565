SELECT pair, timeframe, trade_ms - (trade_ms - 345600000) % duration AS open_time, $trade_bar
FROM (SELECT DISTINCT *, unnest((SELECT list(timeframe) FROM timeframes)) AS timeframe FROM ticks)
JOIN $durations USING (timeframe)
WHERE price > 0 AND NOT isnan(price)
GROUP BY ALL
