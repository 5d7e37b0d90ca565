if(abs(q * 1e4 - floor(q * 1e4) - 0.5) <= 1e-5, 2 * round((floor(q * 1e4) + 0.5) / 2), round(q * 1e4)) / 1e4
