(SELECT * FROM alerts WHERE alert_type = 'RSI_UNDER_30')
