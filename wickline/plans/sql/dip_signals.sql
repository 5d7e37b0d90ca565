WITH RECURSIVE priced AS (SELECT *, 14 AS period, NULL AS seed FROM candles WHERE close > 0),
$wilder,
framed AS (SELECT *, list(close) OVER ($series ROWS 19 PRECEDING) AS closes FROM averaged)
SELECT symbol, timeframe, open_time, close, strength AS rsi, list_avg(closes) - 2 * list_stddev_pop(closes) AS bb_lower
FROM framed
WHERE i >= 19 AND strength < 30 AND close = list_min(closes) AND bb_lower - close > 1e-7 * close
