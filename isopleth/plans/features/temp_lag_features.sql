WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
)
SELECT station_id, datetime, row_number() OVER w - 1 AS trend, temp,
    lag(temp, 1) OVER w AS temp_lag_1, temp - temp_lag_1 AS temp_d1,
    lag(temp, 2) OVER w AS temp_lag_2, temp - temp_lag_2 AS temp_d2,
    lag(temp, 5) OVER w AS temp_lag_5, temp - temp_lag_5 AS temp_d5,
    lag(temp, 7) OVER w AS temp_lag_7, temp - temp_lag_7 AS temp_d7,
    avg(temp) OVER last_3 AS temp_rolling_mean_3,
    stddev_samp(temp) OVER last_3 AS temp_rolling_std_3,
    avg(temp) OVER last_7 AS temp_rolling_mean_7,
    stddev_samp(temp) OVER last_7 AS temp_rolling_std_7,
    avg(temp) OVER last_14 AS temp_rolling_mean_14,
    stddev_samp(temp) OVER last_14 AS temp_rolling_std_14,
    avg(temp) OVER last_30 AS temp_rolling_mean_30,
    stddev_samp(temp) OVER last_30 AS temp_rolling_std_30,
    lead(temp, 1) OVER w AS target_1,
    lead(temp, 2) OVER w AS target_2,
    lead(temp, 3) OVER w AS target_3,
    lead(temp, 4) OVER w AS target_4,
    lead(temp, 5) OVER w AS target_5
FROM days
WINDOW w AS (PARTITION BY station_id ORDER BY datetime),
    last_3 AS (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    last_7 AS (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    last_14 AS (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
    last_30 AS (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
