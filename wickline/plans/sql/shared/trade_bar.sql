first(price ORDER BY trade_ms, seq) AS open, max(price) AS high, min(price) AS low,
last(price ORDER BY trade_ms, seq) AS close, sum(coalesce(if(isnan(size), NULL, size), 0)) AS volume, count(*) AS trades
