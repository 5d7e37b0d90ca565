SELECT symbol, timeframe, closes, found[1] AS q25, found[2] AS q50, found[3] AS q75
FROM (SELECT symbol, timeframe, count(close) AS closes, $rounded_quartiles AS found
      FROM candles GROUP BY symbol, timeframe)
