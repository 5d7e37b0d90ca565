WITH framed AS (SELECT *, list(close) OVER ($series ROWS 19 PRECEDING) AS closes FROM candles)
SELECT symbol, timeframe, open_time,
       if(list_count(closes) = 20, list_avg(closes) + 2 * list_stddev_pop(closes), NULL) AS bb_upper,
       if(list_count(closes) = 20, list_avg(closes) - 2 * list_stddev_pop(closes), NULL) AS bb_lower
FROM framed
