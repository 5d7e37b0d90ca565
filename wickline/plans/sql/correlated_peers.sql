SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 12) DESC, peer))::INT AS place,
       peer, shared, correlation
FROM ($correlations) WHERE correlation >= 0.7
QUALIFY place <= 5
