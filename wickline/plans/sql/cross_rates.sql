WITH RECURSIVE rates AS (
    SELECT pair, string_split(pair, '/') AS sides, last(price ORDER BY trade_ms, seq) AS rate
    FROM ticks WHERE price > 0 AND NOT isnan(price) AND trade_ms <= $now AND len(sides) = 2 GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT pair, sides[1] AS asset, sides[2] AS nearer, rate AS factor FROM rates
    UNION ALL
    SELECT pair, sides[2], sides[1], 1 / rate FROM rates
),
valued (asset, hops, via_pair, value) USING KEY (asset) AS (
    SELECT 'DOLX', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT l.asset, min(v.hops) + 1, min(pair), arg_min(v.value * factor, pair)
    FROM valued v JOIN links l ON l.nearer = v.asset
    WHERE l.asset NOT IN (SELECT asset FROM recurring.valued)
    GROUP BY l.asset
)
SELECT * FROM (SELECT DISTINCT asset FROM links) LEFT JOIN valued USING (asset)
