WITH pairs AS (SELECT instrument AS pair FROM watchlist WHERE asset_class = 'crypto'),
examined AS (
    SELECT pair, unnest(['3m', '5m', '15m', '1h', '4h', '1d', '1w']) AS timeframe FROM pairs
    UNION
    SELECT pair, timeframe FROM exchange_polls SEMI JOIN pairs USING (pair) WHERE fetched_ms <= $now
),
usable AS (SELECT poll_id, count(*) AS n, min(close) = max(close) AS flat FROM ($usable_poll_bars) GROUP BY poll_id)
SELECT pair, timeframe,
       CASE WHEN timeframe NOT IN (SELECT timeframe FROM timeframes) THEN 'unknown_timeframe'
            WHEN poll_id IS NULL THEN 'no_data'
            WHEN bars IS NULL THEN 'fetch_failed'
            WHEN coalesce(n, 0) < 15 THEN 'too_short'
            WHEN flat THEN 'no_rsi'
       END AS reason,
       poll_id, coalesce(n, 0)::INT AS usable_bars,
       if(timeframe IN (SELECT timeframe FROM timeframes) AND bars IS NULL,
          'error al buscar informacion de ' || pair, NULL) AS notice
FROM examined LEFT JOIN ($newest_polls) USING (pair, timeframe) LEFT JOIN usable USING (poll_id)
WHERE reason IS NOT NULL
