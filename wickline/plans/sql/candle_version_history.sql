WITH marked AS (
    SELECT *, [open, high, low, close, volume] IS DISTINCT FROM lag([open, high, low, close, volume]) OVER w AS starts
    FROM ($accepted_updates)
    WINDOW w AS (PARTITION BY symbol, timeframe, open_time ORDER BY revision)
),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY symbol, timeframe, open_time ORDER BY revision))::INT AS version
    FROM marked
)
SELECT symbol, timeframe, open_time, version, open, high, low, close, volume, min(revision) AS from_revision,
       lead(min(revision)) OVER (PARTITION BY symbol, timeframe, open_time ORDER BY version) AS to_revision,
       count(*) AS updates
FROM numbered GROUP BY symbol, timeframe, open_time, version, open, high, low, close, volume
