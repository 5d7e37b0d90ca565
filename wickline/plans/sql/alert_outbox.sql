SELECT symbol, timeframe, open_time, channel_id, channel, target, message,
       CASE channel
           WHEN 'telegram' THEN to_json({chat_id: target, text: message, parse_mode: 'HTML'})
           ELSE to_json({username: target, content: message})
       END::VARCHAR AS payload
FROM (SELECT *, unnest(['telegram', 'discord']) AS channel FROM ($rsi_alerts)) JOIN channels USING (channel)
