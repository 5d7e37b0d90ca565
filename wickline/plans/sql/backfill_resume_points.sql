WITH counted AS (
    SELECT *, count(*) OVER page AS fetches,
           list_max([if(isnan(bar[1]), NULL, bar[1]) FOR bar IN bars])::BIGINT AS newest
    FROM history_pages
    WINDOW page AS (PARTITION BY backfill_id, pair, timeframe, page_no)
    QUALIFY row_number() OVER (page ORDER BY fetched_ms DESC, page_id DESC) = 1
)
SELECT backfill_id, pair, timeframe, count(*) AS pages, sum(fetches - 1)::BIGINT AS retries,
       max(page_no) + 1 - count(*) AS lost_pages, max(newest) AS last_bar_ms,
       coalesce(max(newest) + 1, min(since_ms)) AS next_since_ms,
       lost_pages = 0 AND coalesce(last(len(bars) ORDER BY page_no) = 0, false) AS finished
FROM counted GROUP BY backfill_id, pair, timeframe
