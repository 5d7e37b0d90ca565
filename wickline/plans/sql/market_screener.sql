WITH used AS (
    SELECT *, row_number() OVER ($series DESC) AS recency, first(close) OVER ($series DESC) AS last_close
    FROM ($closed_candles)
    WHERE close > 0 AND symbol IN (SELECT split_part(instrument, '/', 1) FROM watchlist)
),
summary AS (
    SELECT symbol, timeframe, max(open_time) AS open_time, last_close AS close, max(rsi) FILTER (recency = 1) AS rsi,
           avg((used.close <= last_close)::INT) AS close_share,
           count(*) FILTER (recency <= 20 AND used.close >= last_close) = 20 AS at_low
    FROM used GROUP BY symbol, timeframe, last_close
)
SELECT *, row_number() OVER (PARTITION BY timeframe ORDER BY rsi NULLS LAST, symbol) AS rsi_rank FROM summary
