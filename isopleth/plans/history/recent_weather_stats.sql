WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), recent AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC) AS recency FROM days
)
SELECT station_id, last_n, count(*) AS n_days, min(datetime) AS first_date, max(datetime) AS last_date,
    avg(temp) AS temp_mean, stddev_samp(temp) AS temp_std, avg(humidity) AS humidity_mean
FROM (SELECT *, unnest([7, 14, 60]) AS last_n FROM recent)
WHERE recency <= last_n
GROUP BY ALL
