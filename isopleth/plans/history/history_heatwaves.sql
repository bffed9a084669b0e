WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), covered AS (
    SELECT request_id, r.station_id, datetime, tempmax,
        row_number() OVER (PARTITION BY request_id ORDER BY datetime)
            - row_number() OVER (PARTITION BY request_id, tempmax > 35 ORDER BY datetime) AS run
    FROM history_requests r
    JOIN days d ON d.station_id = r.station_id
        AND (start_date IS NULL OR datetime >= start_date)
        AND (end_date IS NULL OR datetime <= end_date)
    WHERE endpoint = 'stats'
)
SELECT request_id, station_id, min(datetime) AS start_date, max(datetime) AS end_date,
    count(*) AS n_days, max(tempmax) AS peak_tempmax
FROM covered
WHERE tempmax > 35
GROUP BY request_id, station_id, run
HAVING count(*) >= 5
