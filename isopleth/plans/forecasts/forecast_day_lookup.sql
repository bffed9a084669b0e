WITH candidates AS (
    SELECT * FROM issued_forecasts QUALIFY issued_on = max(issued_on) OVER (PARTITION BY station_id)
)
SELECT request_id, station_id, coalesce(target_date = on_date, false) AS matched,
    forecast_id, target_date, temp_avg, outlook
FROM history_requests LEFT JOIN candidates USING (station_id)
WHERE endpoint = 'forecast'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY matched DESC, target_date, forecast_id DESC) = 1
