SELECT pair, timeframe, open_time, open, high, low, close, volume, page_id, $utc_day
FROM ($page_bars) WHERE open_time IS NOT NULL
QUALIFY $last_fetched
