SELECT symbol, timeframe, open_time, (count(*) OVER w)::INT AS closes, quantile_cont(close, 0.25) OVER w AS q25,
       quantile_cont(close, 0.5) OVER w AS q50, quantile_cont(close, 0.75) OVER w AS q75
FROM candles WHERE close IS NOT NULL
WINDOW w AS ($series ROWS 499 PRECEDING)
