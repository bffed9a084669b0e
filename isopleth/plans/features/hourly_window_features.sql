WITH readings AS (
    SELECT * FROM obs_hourly
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
)
SELECT station_id, datetime, row_number() OVER w - 1 AS trend,
    lag(temp, 1) OVER w AS temp_lag_1, temp - temp_lag_1 AS temp_d1,
    avg(temp) OVER last_3 AS temp_rolling_mean_3,
    stddev_samp(temp) OVER last_3 AS temp_rolling_std_3,
    lag(temp, 3) OVER w AS temp_lag_3, temp - temp_lag_3 AS temp_d3,
    avg(temp) OVER last_7 AS temp_rolling_mean_7,
    stddev_samp(temp) OVER last_7 AS temp_rolling_std_7,
    lag(temp, 5) OVER w AS temp_lag_5, temp - temp_lag_5 AS temp_d5,
    avg(temp) OVER last_21 AS temp_rolling_mean_21,
    stddev_samp(temp) OVER last_21 AS temp_rolling_std_21,
    lag(humidity, 1) OVER w AS humidity_lag_1, humidity - humidity_lag_1 AS humidity_d1,
    avg(humidity) OVER last_3 AS humidity_rolling_mean_3,
    stddev_samp(humidity) OVER last_3 AS humidity_rolling_std_3,
    lag(humidity, 3) OVER w AS humidity_lag_3, humidity - humidity_lag_3 AS humidity_d3,
    avg(humidity) OVER last_7 AS humidity_rolling_mean_7,
    stddev_samp(humidity) OVER last_7 AS humidity_rolling_std_7,
    lag(humidity, 5) OVER w AS humidity_lag_5, humidity - humidity_lag_5 AS humidity_d5,
    avg(humidity) OVER last_21 AS humidity_rolling_mean_21,
    stddev_samp(humidity) OVER last_21 AS humidity_rolling_std_21,
    lag(pressure, 1) OVER w AS pressure_lag_1, pressure - pressure_lag_1 AS pressure_d1,
    avg(pressure) OVER last_3 AS pressure_rolling_mean_3,
    stddev_samp(pressure) OVER last_3 AS pressure_rolling_std_3,
    lag(pressure, 3) OVER w AS pressure_lag_3, pressure - pressure_lag_3 AS pressure_d3,
    avg(pressure) OVER last_7 AS pressure_rolling_mean_7,
    stddev_samp(pressure) OVER last_7 AS pressure_rolling_std_7,
    lag(pressure, 5) OVER w AS pressure_lag_5, pressure - pressure_lag_5 AS pressure_d5,
    avg(pressure) OVER last_21 AS pressure_rolling_mean_21,
    stddev_samp(pressure) OVER last_21 AS pressure_rolling_std_21,
    lag(cloudcover, 1) OVER w AS cloudcover_lag_1, cloudcover - cloudcover_lag_1 AS cloudcover_d1,
    avg(cloudcover) OVER last_3 AS cloudcover_rolling_mean_3,
    stddev_samp(cloudcover) OVER last_3 AS cloudcover_rolling_std_3,
    lag(cloudcover, 3) OVER w AS cloudcover_lag_3, cloudcover - cloudcover_lag_3 AS cloudcover_d3,
    avg(cloudcover) OVER last_7 AS cloudcover_rolling_mean_7,
    stddev_samp(cloudcover) OVER last_7 AS cloudcover_rolling_std_7,
    lag(cloudcover, 5) OVER w AS cloudcover_lag_5, cloudcover - cloudcover_lag_5 AS cloudcover_d5,
    avg(cloudcover) OVER last_21 AS cloudcover_rolling_mean_21,
    stddev_samp(cloudcover) OVER last_21 AS cloudcover_rolling_std_21,
    pressure_rolling_std_3 * cloudcover_rolling_std_3 AS sea_cloud
FROM readings
WINDOW w AS (PARTITION BY station_id ORDER BY datetime),
    last_3 AS (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    last_7 AS (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    last_21 AS (w ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING)
