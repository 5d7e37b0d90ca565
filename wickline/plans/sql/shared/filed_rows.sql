SELECT file_path, row_no, string_split(file_path, '/') AS parts, parts[-6] AS symbol, parts[-5] AS timeframe,
       array_to_string(parts[-4:-2], '-') AS file_date, ends_with(file_path, '.parquet') AS loadable,
       coalesce(
           timestamp_ms,
           epoch_ms(timestamp_ts),
           if(length(date_text) IN (10, 19),
              epoch_ms(try_strptime(date_text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])), NULL),
           epoch_ms(datetime_ts)
       ) AS open_time,
       open, high, low, close, volume
FROM lake_rows
