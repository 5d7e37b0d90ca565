WITH RECURSIVE priced AS (SELECT *, 14 AS period, NULL AS seed FROM candles WHERE close IS NOT NULL),
$wilder
SELECT symbol, timeframe, open_time, (abs(d) + d) / 2 AS gain, (abs(d) - d) / 2 AS loss,
       if(i >= 14, g, NULL) AS avg_gain, if(i >= 14, l, NULL) AS avg_loss
FROM averaged
