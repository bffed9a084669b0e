SELECT station_id, datetime, origin, row_id, * EXCLUDE (station_id, datetime, origin, row_id)
FROM (
    SELECT *, 'archive' AS origin FROM obs_daily
    UNION ALL BY NAME
    SELECT *, 'update' AS origin FROM daily_updates
)
WHERE datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, datetime ORDER BY origin = 'update' DESC, row_id DESC) = 1
