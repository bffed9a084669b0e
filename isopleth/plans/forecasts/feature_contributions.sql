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
    SELECT forecast_id, station_id, target_date, temp_avg, avg(temp) FILTER (recency <= 7) AS base,
        [
            max(temp) FILTER (recency = 1),
            max(humidity) FILTER (recency = 1),
            max(solarradiation) FILTER (recency = 1),
            max(cloudcover) FILTER (recency = 1),
            max(windspeed) FILTER (recency = 1),
            temp_avg
        ] AS latest_values,
        [
            coalesce(base, avg(temp) FILTER (in_pool)),
            avg(humidity) FILTER (in_pool),
            avg(solarradiation) FILTER (in_pool),
            avg(cloudcover) FILTER (in_pool),
            avg(windspeed) FILTER (in_pool),
            base
        ] AS averages
    FROM history
    GROUP BY forecast_id, station_id, target_date, temp_avg
), terms AS (
    SELECT forecast_id, unnest([1, 2, 3, 4, 5, 6]) AS pos,
        unnest(['temp_lag1', 'humidity', 'solarradiation', 'cloudcover', 'windspeed', 'forecast_delta']) AS feature,
        unnest([0.6, -0.03, 0.01, -0.02, -0.02, 0.4]) AS scale,
        unnest(latest_values) AS latest, unnest(averages) AS usual
    FROM known
), contributions AS (
    SELECT forecast_id, pos, feature,
        round(seen::DECIMAL(18, 6), 1)::DOUBLE AS actual,
        round(usual::DECIMAL(18, 6), 1)::DOUBLE AS average,
        coalesce(round((scale * (seen - usual))::DECIMAL(18, 6), 1)::DOUBLE, 0) AS impact,
        if(abs(usual) > 1e-9, round((100 * (seen - usual) / usual)::DECIMAL(18, 6), 1)::DOUBLE, NULL) AS vs_average_pct
    FROM (SELECT *, if(pos = 6, latest, coalesce(latest, usual)) AS seen FROM terms)
    WHERE seen IS NOT NULL
)
SELECT * FROM contributions
