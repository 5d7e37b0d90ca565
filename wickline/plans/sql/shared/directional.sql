-- The directional indicators and ADX over each series of `ranged`, one row after another, with its `period`.
swings AS (
    SELECT symbol, timeframe, open_time, period, row_number() OVER w - 1 AS i,
           greatest(high, lag(close) OVER w) - least(low, lag(close) OVER w) AS tr,
           high - lag(high) OVER w AS up, lag(low) OVER w - low AS down
    FROM ranged
    WINDOW w AS ($series)
),
directed AS MATERIALIZED (
    SELECT *, if(up > down AND up > 0, up, 0) AS plus, if(down > up AND down > 0, down, 0) AS minus
    FROM swings WHERE i > 0
),
sums AS (
    SELECT symbol, timeframe, max(i) AS i, sum(tr) AS s_tr, sum(plus) AS s_plus, sum(minus) AS s_minus
    FROM directed WHERE i <= period GROUP BY symbol, timeframe HAVING count(*) = min(period)
    UNION ALL
    SELECT d.symbol, d.timeframe, d.i,
           s_tr - s_tr / period + tr, s_plus - s_plus / period + plus, s_minus - s_minus / period + minus
    FROM sums s JOIN directed d ON d.symbol = s.symbol AND d.timeframe = s.timeframe AND d.i = s.i + 1
),
shares AS MATERIALIZED (
    SELECT symbol, timeframe, i, period,
           if(s_tr = 0, 0, 100 * s_plus / s_tr) AS plus_di, if(s_tr = 0, 0, 100 * s_minus / s_tr) AS minus_di,
           if(plus_di + minus_di = 0, 0, 100 * abs(plus_di - minus_di) / (plus_di + minus_di)) AS dx
    FROM sums JOIN directed USING (symbol, timeframe, i)
),
strengths AS (
    SELECT symbol, timeframe, max(i) AS i, avg(dx) AS adx
    FROM shares WHERE i < 2 * period GROUP BY symbol, timeframe HAVING count(*) = min(period)
    UNION ALL
    SELECT d.symbol, d.timeframe, d.i, adx + (dx - adx) / period
    FROM strengths s JOIN shares d ON d.symbol = s.symbol AND d.timeframe = s.timeframe AND d.i = s.i + 1
),
trend AS (
    SELECT symbol, timeframe, open_time, tr AS true_range, plus_di, minus_di, adx
    FROM directed LEFT JOIN shares USING (symbol, timeframe, i) LEFT JOIN strengths USING (symbol, timeframe, i)
)
