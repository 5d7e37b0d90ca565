[$half_even FOR q IN quantile_cont(close, [0.25, 0.5, 0.75])]
