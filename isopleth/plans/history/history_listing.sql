WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
)
SELECT request_id, r.station_id, datetime, strftime(datetime, '%b %d') AS display_date,
    round(temp::DECIMAL(18, 6), 1)::DOUBLE AS temp,
    round(tempmin::DECIMAL(18, 6), 1)::DOUBLE AS tempmin,
    round(tempmax::DECIMAL(18, 6), 1)::DOUBLE AS tempmax,
    round(cloudcover::DECIMAL(18, 6), 1)::DOUBLE AS cloudcover,
    round(solarradiation::DECIMAL(18, 6), 1)::DOUBLE AS solarradiation,
    round(humidity::DECIMAL(18, 6), 1)::DOUBLE AS humidity,
    round(windspeed::DECIMAL(18, 6), 1)::DOUBLE AS windspeed
FROM history_requests r
JOIN days d ON d.station_id = r.station_id
    AND (start_date IS NULL OR datetime >= start_date)
    AND (end_date IS NULL OR datetime <= end_date)
WHERE endpoint = 'history' AND coalesce(group_by, 'daily') = 'daily'
