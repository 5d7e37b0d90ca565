WITH winners AS (SELECT * FROM ($page_bars) WHERE open_time BETWEEN since_ms AND $now QUALIFY $last_fetched)
SELECT pair AS symbol, timeframe, open_time AS id, epoch_ms(open_time) AS timestamp, $local_clock AS timestamp_local,
       open, high, low, close, volume,
       CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END AS returns,
       $utc_day, epoch_ms(open_time)::DATE AS fecha
FROM winners
WINDOW w AS (PARTITION BY pair, timeframe ORDER BY open_time)
