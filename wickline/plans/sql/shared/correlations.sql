WITH hourly AS (SELECT * FROM ($period_returns) WHERE timeframe = '1h')
SELECT a.symbol, b.symbol AS peer, count(*) AS shared, corr(a.returns, b.returns) AS correlation
FROM hourly a JOIN hourly b ON a.open_time = b.open_time AND a.symbol <> b.symbol
GROUP BY ALL
HAVING count(*) >= 24 AND min(a.returns) < max(a.returns) AND min(b.returns) < max(b.returns)
