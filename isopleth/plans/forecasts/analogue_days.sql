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
), scored AS (
    SELECT forecast_id, p.datetime, p.temp, p.temp_avg,
        (6 * abs(p.temp - p.temp_avg) + 0.3 * coalesce(abs(p.humidity - l.humidity), 0)
            + 0.2 * coalesce(abs(p.cloudcover - l.cloudcover), 0))::DECIMAL(18, 6) AS distance
    FROM history p JOIN history l USING (forecast_id)
    WHERE p.in_pool AND l.recency = 1 AND distance IS NOT NULL
), analogues AS (
    SELECT forecast_id, (row_number() OVER (PARTITION BY forecast_id ORDER BY distance, datetime))::INT AS rank_no,
        datetime AS analogue_date, temp AS actual_temp, distance::DOUBLE AS score,
        round(greatest(100 - distance, 0))::INT AS similarity,
        CASE
            WHEN round(abs(temp - temp_avg), 6) < 0.5 THEN 'nearly identical'
            WHEN temp > temp_avg THEN 'warmer'
            ELSE 'cooler'
        END AS verdict
    FROM scored
    QUALIFY rank_no <= 2
)
SELECT * FROM analogues
