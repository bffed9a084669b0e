SELECT station_id, row_id, datetime AS updated_at, temp AS temperature, feelslike AS feels_like,
    humidity, windspeed, conditions
FROM obs_hourly
WHERE datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC, row_id DESC) = 1
