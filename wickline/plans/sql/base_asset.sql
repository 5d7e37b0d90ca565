SELECT DISTINCT pair, split_part(pair, '/', 1) AS symbol,
       if(contains(pair, '/'), substr(pair, strpos(pair, '/') + 1), NULL) AS quote_asset
FROM ticks
