WITH kept AS (SELECT * FROM ($lake_bars) WHERE close > 0 QUALIFY $last_filed),
paired AS (SELECT *, lag(close) OVER ($series) AS previous FROM kept)
SELECT symbol, timeframe, hour(epoch_ms(open_time))::INT AS hour, count(*) AS bars,
       count(*) FILTER (close > previous) AS rising, avg(abs(ln(close / previous))) AS mean_abs_return,
       avg(volume) AS mean_volume
FROM paired WHERE previous IS NOT NULL GROUP BY ALL
