SELECT * EXCLUDE (revision, submitted_ms) FROM ($conformed_updates)
