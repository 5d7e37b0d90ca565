SELECT symbol, timeframe, open_time, $without_nan, file_path, row_no
FROM ($filed_rows) WHERE loadable AND open_time IS NOT NULL
