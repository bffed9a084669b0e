SELECT station_id, max(finished_at) FILTER (status = 'success') AS last_success,
    (DATE '2025-06-30' - last_success::DATE)::INT AS days_since,
    days_since IS NULL OR days_since >= 90 AS is_due
FROM stations LEFT JOIN retrain_log USING (station_id)
GROUP BY station_id
