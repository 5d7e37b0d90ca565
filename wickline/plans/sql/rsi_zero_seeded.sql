WITH RECURSIVE priced AS (SELECT *, 14 AS period, 0 AS seed FROM candles WHERE close IS NOT NULL),
$wilder
SELECT symbol, timeframe, open_time, if(l = 0, 100, strength) AS rsi FROM averaged WHERE i >= 13
