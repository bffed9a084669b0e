WITH days AS (
    SELECT *
    FROM (
        SELECT station_id, datetime, row_id, temp, humidity, false AS is_update FROM obs_daily
        UNION ALL
        SELECT station_id, datetime, row_id, temp, humidity, true FROM daily_updates
    )
    WHERE datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, datetime ORDER BY is_update DESC, row_id DESC) = 1
), recent AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC) AS recency FROM days
), latest AS (
    SELECT station_id, max(datetime) AS last_day,
        avg(temp) FILTER (recency <= 7) + 1.5 * sin(2 * pi() * dayofyear(max(datetime)) / 365.25) AS level,
        floor(least(90, greatest(5, round(2 * (avg(humidity) FILTER (recency <= 60) - 60), 6))))::INT AS chance
    FROM recent
    GROUP BY station_id
)
SELECT station_id, horizon, last_day AS issued_on, last_day + horizon AS target_date,
    round(level + 0.2 * horizon, 1) AS temp_avg,
    chance AS precip_chance,
    if(chance < 40, 'Partly Cloudy', 'Scattered Showers') AS outlook
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS horizon FROM latest)
