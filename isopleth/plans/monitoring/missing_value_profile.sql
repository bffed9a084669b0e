WITH flags AS (
    SELECT 'obs_daily' AS archive, station_id AS station, COLUMNS(*) IS NULL FROM obs_daily
    UNION ALL BY NAME
    SELECT 'obs_hourly' AS archive, station_id AS station, COLUMNS(*) IS NULL FROM obs_hourly
), cells AS (
    UNPIVOT flags ON COLUMNS(* EXCLUDE (archive, station)) INTO NAME column_name VALUE is_null
)
SELECT archive, station AS station_id, column_name, count(*) AS n_rows, count(*) FILTER (is_null) AS n_null,
    round((100 * n_null / n_rows)::DECIMAL(18, 6), 2)::DOUBLE AS null_pct
FROM cells
GROUP BY archive, station, column_name
HAVING n_null > 0
