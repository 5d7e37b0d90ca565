WITH keyed AS (
    SELECT 'candles' AS table_name, symbol, timeframe, open_time, '' AS alert_type FROM candles
    UNION ALL SELECT 'alerts', symbol, timeframe, open_time, alert_type FROM alerts
    UNION ALL SELECT 'candle_updates', symbol, timeframe, open_time, '' FROM ($conformed_updates)
),
counted AS (
    SELECT *, symbol || timeframe || open_time || alert_type IS NOT NULL AS whole, count(*) AS n FROM keyed GROUP BY ALL
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS null_key_rows, count(*) FILTER (whole) AS distinct_keys,
       count(*) FILTER (whole AND n > 1) AS repeated_keys,
       coalesce(sum(n - 1) FILTER (whole), 0)::BIGINT AS surplus_rows
FROM (SELECT unnest(['candles', 'alerts', 'candle_updates']) AS table_name) LEFT JOIN counted USING (table_name)
GROUP BY table_name
