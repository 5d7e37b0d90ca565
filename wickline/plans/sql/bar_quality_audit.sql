SELECT symbol, timeframe, open_time, concat_ws(',',
    CASE WHEN duration IS NULL THEN 'unknown_timeframe' END,
    CASE WHEN (open_time - 345600000) % duration <> 0 THEN 'off_grid' END,
    CASE WHEN open + high + low + close + volume IS NULL THEN 'missing_value' END,
    CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price' END,
    CASE WHEN high < open OR high < close OR high < low OR low > open OR low > close THEN 'bad_range' END,
    CASE WHEN volume < 0 THEN 'negative_volume' END,
    CASE WHEN rsi < 0 OR rsi > 100 THEN 'bad_rsi' END
) AS reasons
FROM candles LEFT JOIN $durations USING (timeframe)
WHERE reasons <> ''
