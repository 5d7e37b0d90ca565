"""Parse raw landed data into typed bars. Collectors fetch the data; this package does not call remote services."""
