WITH RECURSIVE ranged AS (SELECT *, 14 AS period FROM candles WHERE high + low + close IS NOT NULL),
$directional
SELECT symbol, timeframe, open_time, adx FROM candles LEFT JOIN trend USING (symbol, timeframe, open_time)
