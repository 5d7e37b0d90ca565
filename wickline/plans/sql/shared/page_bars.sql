SELECT pair, timeframe, since_ms, fetched_ms, page_id, position, $bar_values
FROM (SELECT *, unnest(bars) AS bar, generate_subscripts(bars, 1) AS position FROM history_pages)
WHERE bar IS NOT NULL
