SELECT DISTINCT * FROM ticks WHERE price > 0 AND NOT isnan(price) AND received_ms - trade_ms BETWEEN 0 AND 599999
