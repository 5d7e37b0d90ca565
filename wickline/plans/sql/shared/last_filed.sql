row_number() OVER (PARTITION BY symbol, timeframe, open_time ORDER BY file_path DESC, row_no DESC) = 1
