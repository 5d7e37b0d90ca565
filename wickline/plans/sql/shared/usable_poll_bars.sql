SELECT * FROM (
    SELECT poll_id, pair, timeframe, fetched_ms, (place - 1)::INT AS position, $bar_values,
           lag(if(isnan(bar[5]), NULL, bar[5])) OVER (PARTITION BY poll_id ORDER BY place) AS previous_close
    FROM (SELECT *, unnest(bars) AS bar, generate_subscripts(bars, 1) AS place
          FROM (SELECT DISTINCT ON (poll_id) * FROM exchange_polls))
)
WHERE open_time + open + high + low + volume IS NOT NULL AND close > 0 AND previous_close > 0
