"""Models fitted to candles."""
