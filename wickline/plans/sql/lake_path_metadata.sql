SELECT file_path, row_no, symbol, timeframe, file_date FROM ($filed_rows)
