WITH successes AS (
    SELECT run_id, station_id, finished_at, if(json_valid(metrics_json), metrics_json, NULL)::JSON AS summary,
        finished_at IS NOT NULL
            AND row_number() OVER (PARTITION BY station_id ORDER BY finished_at DESC, run_id DESC) = 1 AS is_latest
    FROM retrain_log
    WHERE status = 'success'
), cells AS (
    SELECT *, json_extract(summary, '/per_target/temp_t+' || horizon || '/' || split) AS scores
    FROM successes, unnest([1, 2, 3, 4, 5]) AS h(horizon), unnest(['train', 'test']) AS s(split)
)
SELECT run_id, station_id, finished_at, is_latest, horizon, split,
    try_cast((scores -> 'rmse')::VARCHAR AS DOUBLE) AS rmse, try_cast((scores -> 'mae')::VARCHAR AS DOUBLE) AS mae,
    try_cast((scores -> 'r2')::VARCHAR AS DOUBLE) AS r2, try_cast((scores -> 'mse')::VARCHAR AS DOUBLE) AS mse
FROM cells
WHERE json_type(scores) = 'OBJECT'
