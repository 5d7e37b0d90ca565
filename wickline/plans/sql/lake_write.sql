SELECT pair, timeframe, year, month, day, count(*) AS bars, min(open_time) AS first_ms, max(open_time) AS last_ms,
       min(low) AS low, max(high) AS high, sum(volume) AS volume
FROM ($stream_lake_ingest) GROUP BY ALL
