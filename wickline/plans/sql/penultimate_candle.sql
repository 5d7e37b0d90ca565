SELECT * FROM candles QUALIFY row_number() OVER ($series DESC) = 2
