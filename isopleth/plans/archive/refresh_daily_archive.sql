WITH starts AS (
    SELECT station_id, coalesce(max(datetime) + 1, DATE '2023-01-01') AS start_date
    FROM stations LEFT JOIN obs_daily USING (station_id)
    GROUP BY station_id
), fetched AS (
    SELECT station_id, datetime, row_id, temp
    FROM daily_updates JOIN starts USING (station_id)
    WHERE datetime BETWEEN start_date AND DATE '2025-06-30'
), afterwards AS (
    SELECT *
    FROM (SELECT station_id, datetime, row_id, temp FROM obs_daily UNION ALL SELECT * FROM fetched)
    QUALIFY station_id NOT IN (SELECT station_id FROM fetched)
        OR (datetime IS NOT NULL AND row_id = max(row_id) OVER (PARTITION BY station_id, datetime))
)
SELECT station_id,
    CASE
        WHEN start_date > DATE '2025-06-30' THEN 'current'
        WHEN max(datetime) >= start_date THEN 'updated'
        ELSE 'no_data'
    END AS status,
    start_date,
    count(*) FILTER (datetime >= start_date) AS days_added,
    count(row_id) AS total_samples,
    min(datetime) AS first_date,
    max(datetime) AS last_date,
    avg(temp) AS mean_temp
FROM starts LEFT JOIN afterwards USING (station_id)
GROUP BY station_id, start_date
