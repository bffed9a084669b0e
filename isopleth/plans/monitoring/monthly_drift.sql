WITH measures AS (
    SELECT station_id, date_trunc('month', datetime)::DATE AS month_start,
        unnest(['temp', 'humidity', 'precip']) AS measure, unnest([temp, humidity, precip]) AS value
    FROM obs_hourly
    WHERE datetime IS NOT NULL
), months AS (
    SELECT station_id, month_start, measure, avg(value) AS mean, avg((value IS NULL)::INT) <= 0.5 AS is_filled
    FROM measures
    GROUP BY ALL
), compared AS (
    SELECT station_id, m.month_start, measure,
        m.is_filled AND avg((value IS NULL)::INT) <= 0.5 AND count(DISTINCT value) >= 2 AS can_judge,
        if(can_judge, avg(value), NULL) AS original_mean, if(can_judge, m.mean, NULL) AS new_mean,
        abs(new_mean - original_mean) / stddev_samp(value) AS z
    FROM months m JOIN measures earlier USING (station_id, measure)
    WHERE earlier.month_start < m.month_start
    GROUP BY station_id, m.month_start, measure, m.mean, m.is_filled
)
SELECT station_id, month_start, measure, original_mean, new_mean, z AS z_score,
    CASE WHEN z IS NULL THEN 'SKIPPED' WHEN round(z, 6) > 3 THEN 'HIGH' WHEN round(z, 6) > 2 THEN 'MODERATE'
        ELSE 'NONE' END AS drift
FROM compared
