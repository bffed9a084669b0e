WITH readings AS (
    SELECT * FROM obs_hourly
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), final AS (
    SELECT * FROM issued_forecasts
    QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY station_id, model, issued_on, target_date)
), compared AS (
    SELECT forecast_id, f.station_id, model, issued_on, target_date, temp_avg,
        if(row_number() OVER issue = 1, 'now', 'previous') AS basis,
        if(basis = 'now', coalesce(r.temp, r.feelslike), lag(temp_avg) OVER issue) AS compared_with
    FROM final f
    ASOF LEFT JOIN readings r ON r.station_id = f.station_id AND r.datetime < (f.issued_on + 1)::TIMESTAMP
    WINDOW issue AS (PARTITION BY f.station_id, model, issued_on ORDER BY target_date)
)
SELECT *, round((temp_avg - compared_with)::DECIMAL(18, 6), 1)::DOUBLE AS delta,
    CASE WHEN delta > 0 THEN 'warm' WHEN delta < 0 THEN 'cool' ELSE 'neutral' END AS tone
FROM compared
