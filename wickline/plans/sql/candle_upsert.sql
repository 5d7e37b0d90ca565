SELECT * EXCLUDE (submitted_ms) FROM (SELECT * FROM candles UNION ALL BY NAME ($accepted_updates))
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, open_time ORDER BY revision DESC NULLS LAST) = 1
