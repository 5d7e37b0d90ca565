SELECT symbol, timeframe, open_time, 'RSI_UNDER_30' AS alert_type FROM ($rsi_alerts)
