WITH sides AS (
    SELECT station_id, side, measure, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
        avg((value IS NULL)::INT) <= 0.5 AS is_filled, count(DISTINCT value) >= 2 AS varies
    FROM (
        SELECT station_id, side, unnest(['temp', 'tempmax', 'tempmin', 'humidity', 'precip']) AS measure,
            unnest([temp, tempmax, tempmin, humidity, precip]) AS value
        FROM (SELECT *, 'old' AS side FROM obs_daily UNION ALL BY NAME SELECT *, 'new' AS side FROM daily_updates)
    )
    GROUP BY ALL
), compared AS (
    SELECT station_id, measure, b.n AS new_rows, a.is_filled AND b.is_filled AND a.varies AS can_judge,
        if(can_judge, a.mean, NULL) AS mean_before, if(can_judge, b.mean, NULL) AS mean_now,
        abs(mean_now - mean_before) / a.std AS z
    FROM sides a JOIN sides b USING (station_id, measure)
    WHERE a.side = 'old' AND b.side = 'new'
)
SELECT station_id, measure,
    round(mean_before::DECIMAL(18, 6), 2)::DOUBLE AS original_mean,
    round(mean_now::DECIMAL(18, 6), 2)::DOUBLE AS new_mean,
    round((mean_now - mean_before)::DECIMAL(18, 6), 2)::DOUBLE AS difference,
    round(z::DECIMAL(18, 6), 2)::DOUBLE AS z_score,
    CASE WHEN z IS NULL THEN 'SKIPPED' WHEN round(z, 6) > 3 THEN 'HIGH' WHEN round(z, 6) > 2 THEN 'MODERATE'
        ELSE 'NONE' END AS drift
FROM compared
