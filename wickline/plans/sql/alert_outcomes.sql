SELECT e.symbol, e.timeframe, e.open_time, e.close AS entry_close, count(f.close) AS followers,
       arg_max(ln(f.close / e.close), f.open_time) AS last_return, max(ln(f.close / e.close)) AS best_return,
       min(ln(f.close / e.close)) AS worst_return, min(f.open_time) FILTER (f.close > e.close) AS first_gain_time
FROM (FROM candles JOIN $durations USING (timeframe)
      SEMI JOIN $oversold_ledger USING (symbol, timeframe, open_time) WHERE close > 0) e
LEFT JOIN (FROM candles WHERE close > 0) f ON f.symbol = e.symbol AND f.timeframe = e.timeframe
    AND f.open_time > e.open_time AND f.open_time <= e.open_time + 20 * duration
GROUP BY ALL
