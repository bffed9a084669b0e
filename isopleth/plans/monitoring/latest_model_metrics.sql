WITH latest AS (
    SELECT station_id, run_id, if(json_valid(metrics_json), metrics_json, NULL)::JSON AS summary
    FROM retrain_log
    WHERE status = 'success' AND finished_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY finished_at DESC, run_id DESC) = 1
), defaults AS (
    SELECT station_id, unnest(['train', 'test']) AS split, unnest([0.8, 0.78]) AS rmse, unnest([0.6, 0.62]) AS mae
    FROM stations
)
SELECT station_id, split, run_id, if(json_type(summary) = 'OBJECT', 'stored', 'default') AS origin,
    if(origin = 'stored', try_cast((summary -> split -> 'rmse')::VARCHAR AS DOUBLE), defaults.rmse) AS rmse,
    if(origin = 'stored', try_cast((summary -> split -> 'mae')::VARCHAR AS DOUBLE), defaults.mae) AS mae,
    if(origin = 'stored', try_cast((summary -> split -> 'r2')::VARCHAR AS DOUBLE), 0.71) AS r2
FROM defaults LEFT JOIN latest USING (station_id)
