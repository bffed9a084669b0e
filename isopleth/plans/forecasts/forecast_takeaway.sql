WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), history AS (
    SELECT forecast_id, f.station_id, target_date, temp_avg,
        datetime, temp, humidity, solarradiation, cloudcover, windspeed,
        row_number() OVER (PARTITION BY forecast_id ORDER BY datetime DESC) AS recency,
        month(datetime) = month(target_date) AS same_month,
        same_month OR NOT bool_or(month(datetime) = month(target_date)) OVER (PARTITION BY forecast_id) AS in_pool
    FROM issued_forecasts f JOIN days d ON d.station_id = f.station_id AND d.datetime <= f.issued_on
), known AS (
    SELECT forecast_id, station_id, temp_avg,
        round(coalesce(avg(temp) FILTER (recency <= 7), temp_avg)::DECIMAL(18, 6), 1)::DOUBLE AS base_value,
        min(temp) FILTER (in_pool) AS range_min,
        max(temp) FILTER (in_pool) AS range_max
    FROM history
    WHERE temp_avg IS NOT NULL
    GROUP BY forecast_id, station_id, temp_avg
)
SELECT forecast_id, station_id, base_value, round((temp_avg - base_value)::DECIMAL(18, 6), 1)::DOUBLE AS delta,
    CASE
        WHEN delta = 0 THEN 'No change'
        WHEN abs(delta) >= 3 THEN if(delta > 0, 'Much warmer', 'Much cooler')
        WHEN abs(delta) >= 1.5 THEN if(delta > 0, 'Noticeably warmer', 'Noticeably cooler')
        WHEN abs(delta) >= 0.5 THEN if(delta > 0, 'Warmer', 'Cooler')
        ELSE if(delta > 0, 'Slightly warmer', 'Slightly cooler')
    END AS takeaway,
    range_min, range_max,
    if(range_min IS NULL, NULL,
        least(100, greatest(0, 100 * (temp_avg - range_min) / coalesce(nullif(range_max - range_min, 0), 1)))
    ) AS range_position
FROM known
