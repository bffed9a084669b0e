WITH days AS (
    SELECT station_id, datetime::DATE AS obs_date,
        avg(temp) AS temp_mean, min(temp) AS temp_min, max(temp) AS temp_max, stddev_samp(temp) AS temp_std,
        avg(humidity) AS humidity_mean, stddev_samp(humidity) AS humidity_std, avg(pressure) AS pressure_mean,
        avg(windspeed) AS windspeed_mean, max(windspeed) AS windspeed_max, avg(cloudcover) AS cloudcover_mean,
        avg(feelslike) AS feelslike_mean, avg(dew) AS dew_mean, coalesce(sum(precip), 0) AS precip_sum,
        avg(precipprob) AS precipprob_mean
    FROM obs_hourly
    WHERE datetime IS NOT NULL
    GROUP BY ALL
), features AS (
    SELECT station_id, obs_date, horizon, * EXCLUDE (station_id, obs_date, horizon),
        month(obs_date)::INT AS month,
        dayofyear(obs_date)::INT AS day_of_year,
        (month(obs_date) BETWEEN 3 AND 5)::INT AS is_summer,
        (month(obs_date) BETWEEN 6 AND 10)::INT AS is_rainy,
        sin(2 * pi() * day_of_year / 365) AS annual_sin,
        cos(2 * pi() * day_of_year / 365) AS annual_cos,
        lag(temp_mean, 1) OVER w AS temp_lag_1d,
        if(horizon = 2, lag(temp_mean, 2) OVER w, NULL) AS temp_lag_2d,
        if(horizon = 3, lag(temp_mean, 3) OVER w, NULL) AS temp_lag_3d,
        if(horizon = 4, lag(temp_mean, 4) OVER w, NULL) AS temp_lag_4d,
        if(horizon = 5, lag(temp_mean, 5) OVER w, NULL) AS temp_lag_5d,
        if(horizon > 1, lag(temp_mean, 7) OVER w, NULL) AS temp_lag_7d,
        if(horizon = 1, lag(temp_mean, 24) OVER w, NULL) AS temp_lag_24d,
        avg(temp_mean) OVER last_7 AS temp_mean_7d, stddev_samp(temp_mean) OVER last_7 AS temp_std_7d,
        avg(temp_mean) OVER last_30 AS temp_mean_30d, stddev_samp(temp_mean) OVER last_30 AS temp_std_30d,
        temp_max - temp_min AS temp_range,
        lag(temp_max - temp_min) OVER w AS temp_range_lag1,
        lag(humidity_mean) OVER w AS humidity_lag1,
        temp_lag_1d + 0.5 * (humidity_lag1 / 100 - 0.1) * (temp_lag_1d - 14) AS apparent_temp
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS horizon FROM days)
    WINDOW w AS (PARTITION BY station_id, horizon ORDER BY obs_date),
        last_7 AS (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
        last_30 AS (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT *
FROM features
WHERE COLUMNS(lambda name: name NOT LIKE 'temp_lag_%') IS NOT NULL
    AND [temp_lag_1d, temp_lag_2d, temp_lag_3d, temp_lag_4d, temp_lag_5d][horizon] IS NOT NULL
    AND coalesce(temp_lag_7d, temp_lag_24d) IS NOT NULL
