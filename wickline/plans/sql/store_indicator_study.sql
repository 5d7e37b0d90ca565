WITH merged AS MATERIALIZED ($candle_upsert)
SELECT 'market' AS study, * FROM (
    WITH studied AS MATERIALIZED (SELECT *, low AS value, 9 AS period, 30 AS span FROM merged)
    SELECT * FROM ($study)
)
UNION ALL
SELECT 'single', * FROM (
    WITH studied AS MATERIALIZED (
        SELECT *, high AS value, 21 AS period, 50 AS span FROM merged
        WHERE symbol = 'ZENTHA' AND timeframe = '1m' AND open_time BETWEEN 1706400000000 AND 1706504400000
    )
    SELECT * FROM ($study)
)
