WITH RECURSIVE links AS MATERIALIZED (SELECT symbol, peer FROM ($correlations) WHERE correlation >= 0.8),
reached AS (
    SELECT symbol, symbol AS other FROM ($period_returns) WHERE timeframe = '1h'
    UNION
    SELECT r.symbol, l.peer FROM reached r JOIN links l ON l.symbol = r.other
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.symbol = reached.symbol) AS links
FROM reached GROUP BY symbol
