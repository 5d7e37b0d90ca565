WITH bars AS (
    SELECT *, epoch_ms(timestamp) AS open_time FROM ($normalize_columns)
    WHERE timestamp IS NOT NULL AND close > 0 AND NOT isnan(close)
    QUALIFY row_number() OVER (PARTITION BY download_id, timestamp ORDER BY row_no DESC) = 1
),
ordered AS (
    SELECT *, dense_rank() OVER (PARTITION BY symbol, timeframe ORDER BY fetched_ms, download_id) AS turn FROM bars
),
links AS (
    SELECT a.symbol, a.timeframe, a.turn, coalesce(arg_max(b.close / a.close, b.open_time), 1) AS link
    FROM ordered a
    LEFT JOIN ordered b
        ON b.symbol = a.symbol AND b.timeframe = a.timeframe AND b.open_time = a.open_time AND b.turn = a.turn + 1
    GROUP BY ALL
),
factors AS (SELECT *, product(link) OVER (PARTITION BY symbol, timeframe ORDER BY turn DESC) AS factor FROM links)
SELECT symbol, timeframe, open_time, download_id, factor, if(isnan(open), NULL, open) * factor AS open,
       if(isnan(high), NULL, high) * factor AS high, if(isnan(low), NULL, low) * factor AS low, close * factor AS close
FROM ordered JOIN factors USING (symbol, timeframe, turn)
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, open_time ORDER BY turn DESC) = 1
