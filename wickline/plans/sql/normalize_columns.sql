SELECT download_id, row_no, ticker AS symbol, timeframe, fetched_ms, timezone('UTC', bar_time) AS timestamp,
       prices.Close AS close, prices.High AS high, prices.Low AS low, prices.Open AS open, prices.Volume AS volume
FROM stock_feed
