SELECT symbol, timeframe, open_time, 100 * avg_gain / (avg_gain + avg_loss) AS rsi
FROM ($wilder_average) WHERE avg_gain + avg_loss > 0
