WITH days AS (
    SELECT station_id, datetime::DATE AS day, avg(temp) AS mean_temp, min(temp) AS tempmin, max(temp) AS tempmax,
        avg(cloudcover) AS cloudcover,
        avg(solarradiation) AS solarradiation,
        avg(humidity) AS humidity,
        avg(windspeed) AS windspeed
    FROM obs_hourly
    WHERE datetime IS NOT NULL
    GROUP BY ALL
), periods AS (
    SELECT *, 'monthly' AS grain, strftime(day, '%Y-%m') AS period FROM days
    UNION ALL
    SELECT *, 'yearly', strftime(day, '%Y') FROM days
)
SELECT station_id, grain, period, min(day) AS first_date, count(*) AS n_days,
    avg(mean_temp) AS temp, min(tempmin) AS tempmin, max(tempmax) AS tempmax,
    avg(cloudcover) AS cloudcover,
    avg(solarradiation) AS solarradiation,
    avg(humidity) AS humidity,
    avg(windspeed) AS windspeed
FROM periods
GROUP BY ALL
