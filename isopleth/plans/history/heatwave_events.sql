WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY datetime) - 1 AS pos,
        max(datetime) OVER (PARTITION BY station_id) AS last_day
    FROM days
), hot AS (
    SELECT *, pos - row_number() OVER (PARTITION BY station_id ORDER BY datetime) AS run
    FROM numbered
    WHERE tempmax > 35
)
SELECT station_id, min(datetime) AS start_date, max(datetime) AS end_date, min(pos) AS start_pos, max(pos) AS end_pos,
    count(*) AS n_days, max(tempmax) AS peak_tempmax, bool_or(datetime = last_day) AS ongoing
FROM hot
GROUP BY station_id, run
HAVING count(*) >= 5
