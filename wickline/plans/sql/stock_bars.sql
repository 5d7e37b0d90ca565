WITH recent AS (
    SELECT DISTINCT * FROM ($normalize_columns)
    WHERE timestamp BETWEEN epoch_ms($now) - INTERVAL 1 MONTH AND epoch_ms($now)
),
paired AS (SELECT *, lag(close) OVER (PARTITION BY download_id ORDER BY row_no) AS previous FROM recent)
SELECT download_id, row_no, symbol, timeframe, timestamp, open, high, low, close, volume,
       ln(close / previous) AS returns
FROM paired
WHERE close > 0 AND previous > 0 AND NOT isnan(open + high + low + close + volume + previous)
