WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), numbers AS (
    SELECT station_id, unnest(range(24)) AS place,
        unnest([
            'tempmax', 'tempmin', 'feelslikemax', 'feelslikemin', 'feelslike', 'dew', 'humidity', 'precip',
            'precipprob', 'precipcover', 'windgust', 'windspeed', 'windspeedmax', 'windspeedmean',
            'windspeedmin', 'winddir', 'sealevelpressure', 'cloudcover', 'visibility', 'solarradiation',
            'solarenergy', 'uvindex', 'severerisk', 'moonphase'
        ]) AS column_name,
        unnest([
            tempmax, tempmin, feelslikemax, feelslikemin, feelslike, dew, humidity, precip, precipprob,
            precipcover, windgust, windspeed, windspeedmax, windspeedmean, windspeedmin, winddir,
            sealevelpressure, cloudcover, visibility, solarradiation, solarenergy, uvindex, severerisk,
            moonphase
        ]) AS value
    FROM days
), texts AS (
    SELECT station_id,
        unnest(['preciptype', 'conditions', 'icon']) AS column_name, unnest([preciptype, conditions, icon]) AS value
    FROM days
), profiles AS (
    SELECT station_id, column_name, 'numeric' AS kind, 100 * count_if(value IS NULL) / count(*) AS null_pct,
        count(DISTINCT coalesce(value, 0)) = 1 AS is_constant, round(var_samp(value), 6) AS variance, place
    FROM numbers
    GROUP BY ALL
    UNION ALL
    SELECT station_id, column_name, 'category', 100 * count_if(value IS NULL) / count(*),
        count(DISTINCT value) = 1, NULL, NULL
    FROM texts
    GROUP BY ALL
), verdicts AS (
    SELECT station_id, column_name, kind, null_pct,
        CASE
            WHEN null_pct > 50 THEN 'missing'
            WHEN is_constant THEN 'constant'
            WHEN EXISTS (
                FROM profiles e
                WHERE e.station_id = p.station_id AND e.variance = p.variance AND e.place < p.place
                    AND e.null_pct <= 50 AND NOT e.is_constant
            ) THEN 'same_variance'
            ELSE 'kept'
        END AS verdict
    FROM profiles p
)
SELECT * FROM verdicts
