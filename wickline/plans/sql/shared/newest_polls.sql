SELECT * FROM exchange_polls WHERE fetched_ms <= $now
QUALIFY row_number() OVER (PARTITION BY pair, timeframe ORDER BY fetched_ms DESC, poll_id DESC) = 1
