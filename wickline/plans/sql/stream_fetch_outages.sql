WITH failures AS (SELECT DISTINCT poll_id, pair, fetched_ms, error_text FROM exchange_polls WHERE bars IS NULL),
spaced AS (
    SELECT *, fetched_ms - lag(fetched_ms) OVER (PARTITION BY pair ORDER BY fetched_ms, poll_id) AS pause FROM failures
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY pair ORDER BY fetched_ms) AS outage FROM spaced
)
SELECT pair, min(fetched_ms) AS first_ms, max(fetched_ms) AS last_ms, count(*) AS failures,
       last(error_text ORDER BY fetched_ms, poll_id) AS last_error
FROM numbered GROUP BY pair, outage
