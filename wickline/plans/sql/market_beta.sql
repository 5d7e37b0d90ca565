WITH observed AS (
    SELECT *, avg(returns) OVER (
        PARTITION BY timeframe, open_time ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS market
    FROM ($period_returns)
)
SELECT symbol, timeframe, count(*) AS observations,
       CASE WHEN var_pop(market) < 1e-20 THEN NULL WHEN var_pop(returns) < 1e-20 THEN 0
            ELSE regr_slope(returns, market) END AS beta,
       CASE WHEN least(var_pop(market), var_pop(returns)) >= 1e-20 THEN corr(returns, market) END AS correlation
FROM observed WHERE market IS NOT NULL GROUP BY ALL HAVING count(*) >= 20
