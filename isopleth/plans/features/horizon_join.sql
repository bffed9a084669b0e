WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), means AS (
    SELECT station_id, datetime::DATE AS feature_date,
        avg(temp) AS temp_mean, avg(humidity) AS humidity_mean, avg(pressure) AS pressure_mean
    FROM obs_hourly
    GROUP BY ALL
)
SELECT station_id, feature_date, (datetime - feature_date)::INT AS horizon, datetime AS target_date,
    temp_mean, humidity_mean, pressure_mean, temp AS daily_temp
FROM means JOIN days USING (station_id)
WHERE datetime - feature_date BETWEEN 1 AND 5
