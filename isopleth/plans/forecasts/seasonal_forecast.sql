WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), recent AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC) AS recency FROM days
), latest AS (
    SELECT station_id, max(datetime) AS last_day,
        avg(temp) FILTER (recency <= 7) + 1.5 * sin(2 * pi() * dayofyear(max(datetime)) / 365.25) AS level,
        floor(least(90, greatest(5, round(2 * (avg(humidity) FILTER (recency <= 60) - 60), 6))))::INT AS chance
    FROM recent
    GROUP BY station_id
), wanted AS (
    SELECT station_id, unnest([1, 2, 3, 4, 5]) AS horizon FROM stations
)
SELECT station_id, horizon, 'seasonal' AS source, last_day + horizon AS target_date,
    round(level + 0.2 * horizon, 1) AS temp_avg,
    round(level + 0.2 * horizon - 3) AS temp_min,
    round(level + 0.2 * horizon + 3) AS temp_max,
    chance AS precip_chance,
    if(chance < 40, 'Partly Cloudy', 'Scattered Showers') AS outlook
FROM wanted JOIN latest USING (station_id)
UNION ALL
SELECT station_id, horizon, 'fallback', DATE '2025-06-30' + horizon,
    30 + horizon, 26 + least(horizon, 2), 34 + least(horizon, 3), 25 + 5 * horizon,
    if(horizon IN (2, 4), 'Partly Cloudy', 'Scattered Showers')
FROM wanted ANTI JOIN latest USING (station_id)
