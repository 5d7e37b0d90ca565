SELECT open_time, if(ratio > 1, 'gainer', 'loser') AS side,
       (row_number() OVER biggest_first)::INT AS place, symbol, returns
FROM ($period_returns) WHERE timeframe = '1d' AND ratio <> 1
WINDOW biggest_first AS (PARTITION BY open_time, ratio > 1 ORDER BY if(ratio > 1, -ratio, ratio), symbol)
QUALIFY place <= 10
