WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), covered AS (
    SELECT request_id, r.station_id, datetime, temp, tempmin, tempmax,
        row_number() OVER (PARTITION BY request_id ORDER BY datetime)
            - row_number() OVER (PARTITION BY request_id, tempmax > 35 ORDER BY datetime) AS run
    FROM history_requests r
    LEFT JOIN days d ON d.station_id = r.station_id
        AND (start_date IS NULL OR datetime >= start_date)
        AND (end_date IS NULL OR datetime <= end_date)
    WHERE endpoint = 'stats'
), marked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id, tempmax > 35, run ORDER BY datetime) AS day_of_run
    FROM covered
)
SELECT request_id, station_id, count(datetime) AS count_days,
    round(avg(temp)::DECIMAL(18, 6), 1)::DOUBLE AS avg_temp,
    round(max(tempmax)::DECIMAL(18, 6), 1)::DOUBLE AS peak_tempmax,
    round(min(tempmin)::DECIMAL(18, 6), 1)::DOUBLE AS lowest_tempmin,
    count(*) FILTER (tempmax > 35 AND day_of_run = 5) AS heatwaves
FROM marked
GROUP BY ALL
