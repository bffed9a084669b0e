SELECT * EXCLUDE (name, address, resolvedaddress, latitude, longitude, description, source)
FROM (SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM obs_daily GROUP BY ALL)
