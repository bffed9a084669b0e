WITH readings AS (
    SELECT * FROM obs_hourly
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), final AS (
    SELECT * FROM issued_forecasts
    QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY station_id, model, issued_on, target_date)
), compared AS (
    SELECT forecast_id, f.station_id, target_date, temp_avg, outlook,
        if(row_number() OVER issue = 1, 'now', 'previous') AS basis,
        if(basis = 'now', coalesce(r.temp, r.feelslike), lag(temp_avg) OVER issue) AS compared_with
    FROM final f
    ASOF LEFT JOIN readings r ON r.station_id = f.station_id AND r.datetime < (f.issued_on + 1)::TIMESTAMP
    WINDOW issue AS (PARTITION BY f.station_id, model, issued_on ORDER BY target_date)
), changes AS (
    SELECT *, round((temp_avg - compared_with)::DECIMAL(18, 6), 1) AS delta FROM compared
)
SELECT forecast_id, station_id, strftime(target_date, '%B %-d') AS display_date,
    CASE
        WHEN outlook LIKE '%Rain%' THEN 'rain'
        WHEN outlook LIKE '%Sunny%' THEN 'sun'
        WHEN outlook LIKE '%Partly Cloudy%' THEN 'cloud-sun'
        WHEN outlook LIKE '%Drizzle%' THEN 'drizzle'
        ELSE 'cloud'
    END AS icon,
    CASE
        WHEN regexp_matches(outlook, 'storm|thunder', 'i') THEN 'storm'
        WHEN regexp_matches(outlook, 'rain|drizzle|shower', 'i') THEN 'rain'
        WHEN regexp_matches(outlook, 'sun|clear', 'i') THEN 'clear'
        ELSE 'cloud'
    END AS theme,
    coalesce(if(delta > 0, '+', '') || delta || '°C', if(basis = 'now', 'Start', '—')) AS delta_text,
    CASE
        WHEN basis = 'previous' THEN 'vs previous day'
        WHEN compared_with IS NOT NULL THEN 'vs right now'
        ELSE 'starting point'
    END AS caption,
    coalesce(['Cooler', 'No change', 'Warmer'][sign(delta) + 2], caption) AS badge,
    coalesce(['down', 'level', 'up'][sign(delta) + 2], 'level') AS arrow
FROM changes
