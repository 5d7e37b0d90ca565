SELECT symbol, timeframe, count(*) AS alerts, count(*) FILTER (rsi < 30) AS confirmed,
       count(*) FILTER (rsi >= 30) AS revised, count(c.symbol) - count(rsi) AS blank,
       count(*) - count(c.symbol) AS orphaned, max(open_time) AS last_alert_time
FROM $oversold_ledger LEFT JOIN candles c USING (symbol, timeframe, open_time)
GROUP BY ALL
