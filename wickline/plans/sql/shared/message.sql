'⚠️ RSI ' || symbol || ' ' || timeframe || chr(10) || coalesce(local_time, 'None') || chr(10)
    || printf('RSI = %.2f', rsi)
