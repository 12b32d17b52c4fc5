SELECT * EXCLUDE (received_at) FROM observations
