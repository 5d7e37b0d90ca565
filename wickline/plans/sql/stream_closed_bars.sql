WITH counted AS ($timely_ticks)
SELECT pair, trade_ms - trade_ms % 60000 AS open_time, $trade_bar
FROM counted
WHERE open_time + 60000 <= (SELECT max(trade_ms) - 600000 FROM counted)
GROUP BY ALL
