WITH updates AS (SELECT symbol, timeframe, open_time, close, revision FROM ($accepted_updates) WHERE close IS NOT NULL),
triggers AS (
    SELECT symbol, timeframe, revision FROM updates
    QUALIFY open_time > max(open_time) OVER (
        PARTITION BY symbol, timeframe ORDER BY revision ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
known AS (
    SELECT symbol, timeframe, t.revision, open_time, arg_max(close, u.revision) AS close
    FROM triggers t JOIN updates u USING (symbol, timeframe) WHERE u.revision <= t.revision GROUP BY ALL
),
polled AS (
    SELECT symbol, timeframe, revision, list(open_time ORDER BY open_time)[-2] AS open_time,
           list(close ORDER BY open_time)[2:-2] AS closes
    FROM (FROM known QUALIFY row_number() OVER (PARTITION BY revision ORDER BY open_time DESC) <= 30)
    GROUP BY ALL
),
moved AS (
    SELECT *, [closes[k + 1] - closes[k] FOR k IN range(1, len(closes))] AS changes FROM polled WHERE len(closes) > 14
)
SELECT symbol, timeframe, open_time, closes[-1] AS close, $rsi_of_changes AS rsi, revision
FROM moved WHERE rsi IS NOT NULL
