-- The lake's bars stand in for the stored candles in the statements of the indicators.
WITH candles AS MATERIALIZED (SELECT * FROM ($lake_bars) WHERE high + low + close IS NOT NULL QUALIFY $last_filed)
SELECT symbol, timeframe, closes AS bars, min(open_time) OVER whole AS first_ms, open_time AS last_ms, close, rsi, adx,
       bb_upper, bb_lower, count(*) FILTER (is_minimum) OVER whole AS minima, q25, q50, q75
FROM ($indicator_table) JOIN ($price_quantiles) USING (symbol, timeframe)
WINDOW whole AS (PARTITION BY symbol, timeframe)
QUALIFY open_time = max(open_time) OVER whole
