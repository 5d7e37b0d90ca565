(SELECT timeframe, minutes, minutes::BIGINT * 60000 AS duration FROM timeframes)
