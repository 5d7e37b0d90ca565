WITH moves AS (
    SELECT timeframe, open_time, close / lag(close) OVER ($series) AS ratio,
           last_value(CASE WHEN rsi < 30 THEN true WHEN rsi > 70 THEN false END IGNORE NULLS)
               OVER ($series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS holding
    FROM candles ANTI JOIN ($bar_quality_audit) USING (symbol, timeframe, open_time)
    WHERE NOT isnan(rsi)
),
steps AS (
    SELECT timeframe, open_time, count(*) AS symbols, count(*) FILTER (holding) AS held,
           avg(if(holding, ratio, 1)) AS growth, avg(ratio) AS market_growth
    FROM moves WHERE ratio IS NOT NULL GROUP BY ALL
),
curves AS (
    SELECT *, product(growth) OVER so_far AS equity, product(market_growth) OVER so_far AS market_equity
    FROM steps
    WINDOW so_far AS (PARTITION BY timeframe ORDER BY open_time)
)
SELECT *, equity / greatest(1, max(equity) OVER (PARTITION BY timeframe ORDER BY open_time)) AS peak_share FROM curves
