WITH polled AS (SELECT *, pair AS symbol FROM ($poll_candles)),
checked AS (
    SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY open_time DESC) = 2
              AND coalesce(open_time + duration <= fetched_ms, false) AND rsi < 30 AS alerts
    FROM polled LEFT JOIN $durations USING (timeframe)
)
SELECT symbol, timeframe, open_time, open, high, low, close, volume, rsi, local_time, bool_or(alerts) OVER w AS alerted
FROM checked
WINDOW w AS (PARTITION BY symbol, timeframe, open_time)
QUALIFY row_number() OVER (w ORDER BY fetched_ms DESC, poll_id DESC) = 1
