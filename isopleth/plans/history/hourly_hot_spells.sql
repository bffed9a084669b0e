WITH readings AS (
    SELECT * FROM obs_hourly
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY datetime) AS pos FROM readings
), hot AS (
    SELECT *, pos - row_number() OVER (PARTITION BY station_id ORDER BY datetime) AS run
    FROM numbered
    WHERE temp > 35
)
SELECT station_id, min(datetime) AS start_time, max(datetime) AS end_time,
    count(*) AS n_readings, max(temp) AS peak_temp, avg(temp) AS mean_temp
FROM hot
GROUP BY station_id, run
HAVING count(*) >= 5
