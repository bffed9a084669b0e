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
), first_days AS (
    SELECT * FROM issued_forecasts
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY issued_on DESC, target_date, forecast_id DESC) = 1
)
SELECT station_id,
    coalesce(l.temp, 24) AS temp,
    coalesce(l.feelslike, l.temp, 24) AS feelslike,
    coalesce(l.humidity, 70) AS humidity,
    coalesce(l.windspeed, 3) AS windspeed,
    coalesce(l.conditions, 'Overcast') AS conditions,
    coalesce(temp_max, 29) AS tempmax,
    coalesce(temp_min, 26) AS tempmin,
    coalesce(precip_chance, 40) AS precipprob,
    coalesce(outlook, 'Cloudy') AS description,
    round((precipprob / 20)::DECIMAL(18, 6), 1)::DOUBLE AS precip,
    least(round(1.2 * precipprob), 100)::INT AS severerisk
FROM stations
LEFT JOIN latest l USING (station_id)
LEFT JOIN first_days USING (station_id)
