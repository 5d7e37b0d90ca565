-- All indicators over `studied`, whose rows carry the chosen `value`, `period` and `span` of the window.
WITH own_rsi AS (
    WITH RECURSIVE priced AS (SELECT * REPLACE (value AS close), NULL AS seed FROM studied WHERE value IS NOT NULL),
    $wilder
    SELECT symbol, timeframe, open_time, strength AS rsi FROM averaged WHERE i >= period
),
research AS (
    WITH RECURSIVE priced AS (SELECT *, 0 AS seed FROM studied WHERE close IS NOT NULL),
    $wilder
    SELECT symbol, timeframe, open_time, if(l = 0, 100, strength) AS research_rsi FROM averaged WHERE i >= period - 1
),
trends AS (
    WITH RECURSIVE ranged AS (SELECT * FROM studied WHERE high + low + close IS NOT NULL),
    $directional
    SELECT * FROM trend
),
framed AS (
    SELECT symbol, timeframe, open_time, value, list(value) OVER w AS recent, count(value) OVER w = span AS is_full,
           [$half_even FOR q IN quantile_cont(value, [0.1, 0.9]) OVER (PARTITION BY symbol, timeframe)] AS levels
    FROM studied
    WINDOW w AS ($series ROWS span - 1 PRECEDING)
)
SELECT symbol, timeframe, open_time, rsi, research_rsi, plus_di, minus_di, adx,
       if(is_full, list_avg(recent) + 2 * list_stddev_pop(recent), NULL) AS bb_upper,
       if(is_full, list_avg(recent) - 2 * list_stddev_pop(recent), NULL) AS bb_lower,
       is_full AND value = list_min(recent) AS is_minimum, levels[1] AS q10, levels[2] AS q90
FROM framed
LEFT JOIN own_rsi USING (symbol, timeframe, open_time)
LEFT JOIN research USING (symbol, timeframe, open_time)
LEFT JOIN trends USING (symbol, timeframe, open_time)
