SELECT DISTINCT * FROM ($conformed_updates) WHERE symbol IS NOT NULL AND timeframe IS NOT NULL AND open_time IS NOT NULL
