row_number() OVER (PARTITION BY pair, timeframe, open_time ORDER BY fetched_ms DESC, page_id DESC, position DESC) = 1
