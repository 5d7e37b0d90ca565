WITH RECURSIVE ahead AS (SELECT *, lead(close, 5) OVER ($series) AS later FROM candles WHERE close > 0),
priced AS (SELECT *, unnest([7, 14, 21, 28]) AS period, NULL AS seed FROM ahead),
$wilder
SELECT timeframe, period, threshold, count(*) AS signals, count(DISTINCT symbol) AS symbols,
       count(*) FILTER (later > close) AS wins, avg(ln(later / close)) AS mean_return
FROM (SELECT *, unnest([20, 25, 30, 35]) AS threshold FROM averaged)
WHERE i >= period AND strength < threshold - 1e-9 AND later IS NOT NULL
GROUP BY ALL
