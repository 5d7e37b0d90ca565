WITH $refreshed_store
SELECT * EXCLUDE (refreshed) FROM store
