WITH closing AS (SELECT *, open_time + duration AS closed FROM candles JOIN $durations USING (timeframe))
SELECT b.symbol, b.open_time, b.rsi AS rsi_15m, h.rsi AS rsi_1h, f.rsi AS rsi_4h, d.rsi AS rsi_1d,
       len([value FOR value IN [b.rsi, h.rsi, f.rsi, d.rsi] IF value < 30])::INT AS oversold_count
FROM (FROM closing WHERE timeframe = '15m') b
ASOF LEFT JOIN (FROM closing WHERE timeframe = '1h') h ON h.symbol = b.symbol AND h.closed <= b.closed
ASOF LEFT JOIN (FROM closing WHERE timeframe = '4h') f ON f.symbol = b.symbol AND f.closed <= b.closed
ASOF LEFT JOIN (FROM closing WHERE timeframe = '1d') d ON d.symbol = b.symbol AND d.closed <= b.closed
