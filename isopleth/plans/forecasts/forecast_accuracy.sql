WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), final AS (
    SELECT * FROM issued_forecasts
    QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY station_id, model, issued_on, target_date)
), verified AS (
    SELECT f.station_id, model, issued_on, (target_date - issued_on)::INT AS horizon,
        d.temp AS actual, temp_avg - d.temp AS error
    FROM final f JOIN days d ON d.station_id = f.station_id AND d.datetime = f.target_date
    WHERE horizon BETWEEN 1 AND 5 AND error IS NOT NULL
), errors AS (
    SELECT station_id, model, horizon, count(*) AS n_forecasts,
        avg(abs(error)) AS mae, avg(error * error) AS mse, sqrt(mse) AS rmse,
        if(count(DISTINCT actual) > 1, 1 - mse / var_pop(actual), NULL) AS r2
    FROM verified
    GROUP BY station_id, model, horizon
)
SELECT * FROM errors
UNION ALL
SELECT station_id, model, 0, sum(n_forecasts)::BIGINT, avg(mae), avg(mse), avg(rmse), avg(r2)
FROM errors
GROUP BY station_id, model
