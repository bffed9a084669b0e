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
    SELECT horizon, count(*) AS n_cases,
        avg(abs(h.error)) AS mae_hourly, avg(abs(d.error)) AS mae_daily,
        sqrt(avg(h.error * h.error)) AS rmse_hourly, sqrt(avg(d.error * d.error)) AS rmse_daily,
        if(count(DISTINCT h.actual) > 1, 1 - avg(h.error * h.error) / var_pop(h.actual), NULL) AS r2_hourly,
        if(count(DISTINCT d.actual) > 1, 1 - avg(d.error * d.error) / var_pop(d.actual), NULL) AS r2_daily
    FROM verified h JOIN verified d USING (station_id, issued_on, horizon)
    WHERE h.model = 'hourly' AND d.model = 'daily'
    GROUP BY horizon
), with_average AS (
    SELECT * FROM errors
    UNION ALL
    SELECT 0, sum(n_cases)::BIGINT, avg(COLUMNS(* EXCLUDE (horizon, n_cases))) FROM errors HAVING count(*) > 0
)
SELECT *,
    CASE sign(round(rmse_hourly, 6) - round(rmse_daily, 6)) WHEN -1 THEN 'hourly' WHEN 1 THEN 'daily' ELSE 'tie' END
        AS winner
FROM with_average
