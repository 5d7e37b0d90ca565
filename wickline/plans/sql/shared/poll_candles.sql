WITH moved AS (
    SELECT *, close - lag(close) OVER (PARTITION BY poll_id ORDER BY position) AS change FROM ($usable_poll_bars)
),
listed AS (
    SELECT *, list(change) OVER (PARTITION BY poll_id ORDER BY position) AS changes FROM moved WHERE change IS NOT NULL
)
SELECT poll_id, pair, timeframe, fetched_ms, open_time, open, high, low, close, volume,
       $rsi_of_changes AS rsi, $local_text AS local_time
FROM listed
WHERE len(changes) >= 14 AND rsi IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY poll_id, open_time ORDER BY position DESC) = 1
