"""Reports on stored candles, alerts, trades and data lakes."""
