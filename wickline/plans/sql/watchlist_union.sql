SELECT asset_class, instrument, row_number() OVER (ORDER BY asset_class <> 'crypto', min(entry_no)) AS position,
       split_part(instrument, '/', 1) AS symbol,
       if(contains(instrument, '/'), substr(instrument, strpos(instrument, '/') + 1), NULL) AS quote_asset,
       count(*) AS entries, count(*) OVER (PARTITION BY split_part(instrument, '/', 1)) > 1 AS collides
FROM watchlist GROUP BY asset_class, instrument
