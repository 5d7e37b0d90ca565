"""Market-wide candles, technical indicators and oversold alerts on Spark."""

__version__ = "0.1.0"
