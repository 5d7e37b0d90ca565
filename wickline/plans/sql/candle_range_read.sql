SELECT * FROM candles
WHERE symbol = 'ZENTHA' AND CASE timeframe
    WHEN '1m' THEN open_time BETWEEN 1672531200000 AND 1706504400000
    WHEN '1h' THEN open_time >= 1706400000000
    WHEN '1d' THEN open_time <= 1705881600000
    WHEN '5m' THEN true
END
