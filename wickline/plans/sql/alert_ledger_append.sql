-- The ledger holds each key once, even if the alerts it starts from repeat one.
SELECT * FROM alerts UNION ($unsent_alerts)
