SELECT DISTINCT * EXCLUDE (row_id) FROM obs_hourly WHERE datetime IS NOT NULL
