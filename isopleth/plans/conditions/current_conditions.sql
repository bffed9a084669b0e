WITH latest AS (
    SELECT *
    FROM (
        SELECT 'hourly' AS origin, station_id, row_id, datetime, temp, feelslike, humidity, windspeed, conditions
        FROM obs_hourly
        UNION ALL
        SELECT 'daily', station_id, row_id, datetime, temp, feelslike, humidity, windspeed, conditions
        FROM obs_daily
    )
    WHERE datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY origin = 'hourly' DESC, datetime DESC, row_id DESC) = 1
)
SELECT station_id, coalesce(origin, 'none') AS origin, address AS place, datetime AS updated_at,
    temp AS temperature, feelslike AS feels_like, humidity, windspeed, conditions
FROM stations LEFT JOIN latest USING (station_id)
