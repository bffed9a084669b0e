WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
)
SELECT request_id, r.station_id,
    if(group_by = 'monthly', strftime(datetime, '%Y-%m'), strftime(datetime, '%Y')) AS period,
    min(datetime) AS first_date,
    count(*) AS n_days,
    round(avg(temp)::DECIMAL(18, 6), 1)::DOUBLE AS temp,
    round(min(tempmin)::DECIMAL(18, 6), 1)::DOUBLE AS tempmin,
    round(max(tempmax)::DECIMAL(18, 6), 1)::DOUBLE AS tempmax,
    round(avg(cloudcover)::DECIMAL(18, 6), 1)::DOUBLE AS cloudcover,
    round(avg(solarradiation)::DECIMAL(18, 6), 1)::DOUBLE AS solarradiation,
    round(avg(humidity)::DECIMAL(18, 6), 1)::DOUBLE AS humidity,
    round(avg(windspeed)::DECIMAL(18, 6), 1)::DOUBLE AS windspeed
FROM history_requests r
JOIN days d ON d.station_id = r.station_id
    AND (start_date IS NULL OR datetime >= start_date)
    AND (end_date IS NULL OR datetime <= end_date)
WHERE endpoint = 'history' AND group_by <> 'daily'
GROUP BY ALL
