WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), measures AS (
    SELECT station_id, datetime,
        unnest(['temp', 'humidity', 'cloudcover', 'solarradiation', 'windspeed']) AS measure,
        unnest([temp, humidity, cloudcover, solarradiation, windspeed]) AS value,
        unnest([20, 50, 10, 100, 3]) AS low,
        unnest([38, 95, 90, 350, 25]) AS high
    FROM days
)
SELECT station_id, x.measure AS x_measure, y.measure AS y_measure,
    regr_count(y.value, x.value)::BIGINT AS n_pairs,
    if(count(DISTINCT x.value) FILTER (y.value IS NOT NULL) > 1, regr_slope(y.value, x.value), NULL) AS slope,
    regr_avgy(y.value, x.value) - slope * regr_avgx(y.value, x.value) AS intercept,
    intercept + slope * x.low AS y_at_low,
    intercept + slope * x.high AS y_at_high
FROM measures x JOIN measures y USING (station_id, datetime)
WHERE x.measure <> y.measure
GROUP BY station_id, x.measure, y.measure, x.low, x.high
