WITH counted AS ($timely_ticks),
candles AS (
    SELECT pair AS symbol, '15m' AS timeframe, trade_ms - trade_ms % 900000 AS open_time,
           last(price ORDER BY trade_ms, seq) AS close
    FROM counted
    WHERE open_time + 900000 <= (SELECT max(trade_ms) - 600000 FROM counted)
    GROUP BY ALL
)
SELECT symbol AS pair, open_time, close, rsi
FROM candles JOIN ($rsi_trailing) USING (symbol, timeframe, open_time)
WHERE changes = 27 AND rsi < 30
