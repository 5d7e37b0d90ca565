SELECT file_path, symbol, timeframe, file_date, loadable, count(*) AS row_count,
       count(*) - count(open_time) AS undated_rows, min(open_time) AS first_ms, max(open_time) AS last_ms,
       count(open_time) FILTER ([year, month, day] <> [part::INT FOR part IN parts[-4:-2]]) AS misfiled_rows
FROM (SELECT *, $utc_day FROM ($filed_rows)) GROUP BY ALL
