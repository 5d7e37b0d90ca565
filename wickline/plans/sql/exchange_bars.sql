SELECT poll_id, position, pair AS symbol, timeframe, open_time, epoch_ms(open_time) AS timestamp,
       open, high, low, close, volume, ln(close / previous_close) AS returns, $local_text AS local_time
FROM ($usable_poll_bars)
