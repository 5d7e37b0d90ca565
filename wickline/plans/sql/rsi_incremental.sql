SELECT * FROM ($rsi) WHERE open_time >= 1706400000000
