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
), feature_lists AS (
    SELECT forecast_id, list({
        'feature': feature, 'actual': actual, 'average': average,
        'vs_average': coalesce(printf('%+.1f%%', vs_average_pct), '—'), 'impact': impact
    } ORDER BY pos) AS feature_list
    FROM contributions
    GROUP BY forecast_id
), analogue_lists AS (
    SELECT forecast_id,
        list({'analogue_date': analogue_date, 'actual_temp': actual_temp, 'similarity': similarity} ORDER BY rank_no)
            AS analogue_list
    FROM analogues
    GROUP BY forecast_id
), ranges AS (
    SELECT forecast_id, {
        'temp_min': round(min(temp)::DECIMAL(18, 6), 1)::DOUBLE,
        'temp_p25': round(quantile_cont(temp, 0.25)::DECIMAL(18, 6), 1)::DOUBLE,
        'temp_avg': round(avg(temp)::DECIMAL(18, 6), 1)::DOUBLE,
        'temp_p75': round(quantile_cont(temp, 0.75)::DECIMAL(18, 6), 1)::DOUBLE,
        'temp_max': round(max(temp)::DECIMAL(18, 6), 1)::DOUBLE
    } AS historical_range
    FROM history
    WHERE in_pool AND temp IS NOT NULL
    GROUP BY forecast_id
)
SELECT forecast_id, station_id, target_date,
    strftime(target_date, '%A, %b %-d')
        || if(day(target_date) BETWEEN 11 AND 13, 'th', coalesce(['st', 'nd', 'rd'][day(target_date) % 10], 'th'))
        || coalesce(' (' || round(temp_avg::DECIMAL(18, 6), 1) || '°C)', '') AS label,
    round(base::DECIMAL(18, 6), 1)::DOUBLE AS base_value,
    round(temp_avg::DECIMAL(18, 6), 1)::DOUBLE AS final_prediction,
    coalesce(feature_list, []) AS features,
    historical_range,
    coalesce(analogue_list, []) AS analogues
FROM known
LEFT JOIN feature_lists USING (forecast_id)
LEFT JOIN ranges USING (forecast_id)
LEFT JOIN analogue_lists USING (forecast_id)
