SELECT candles.* FROM candles JOIN $durations USING (timeframe) WHERE open_time + duration <= $now
