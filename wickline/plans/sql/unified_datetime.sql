SELECT file_path, row_no, epoch_ms(open_time) AS datetime, hour(datetime)::INT AS hour, minute(datetime)::INT AS minute
FROM ($filed_rows)
