WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), split_days AS (
    SELECT *,
        if(row_number() OVER (PARTITION BY station_id ORDER BY datetime)
            <= floor(0.8 * count(*) OVER (PARTITION BY station_id)), 'train', 'test') AS split
    FROM days
), numbers AS (
    SELECT station_id, datetime, split, unnest(range(24)) AS place,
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
    FROM split_days
), texts AS (
    SELECT station_id, datetime, split,
        unnest(['preciptype', 'conditions', 'icon']) AS column_name, unnest([preciptype, conditions, icon]) AS value
    FROM split_days
), profiles AS (
    SELECT column_name, 'numeric' AS kind, 100 * count_if(value IS NULL) / count(*) AS null_pct,
        count(DISTINCT coalesce(value, 0)) = 1 AS is_constant, round(var_samp(value), 6) AS variance, place
    FROM numbers
    WHERE split = 'train'
    GROUP BY ALL
    UNION ALL
    SELECT column_name, 'category', 100 * count_if(value IS NULL) / count(*),
        count(DISTINCT value) = 1, NULL, NULL
    FROM texts
    WHERE split = 'train'
    GROUP BY ALL
), verdicts AS (
    SELECT column_name, kind, null_pct,
        CASE
            WHEN null_pct > 50 THEN 'missing'
            WHEN is_constant THEN 'constant'
            WHEN EXISTS (
                FROM profiles e
                WHERE e.variance = p.variance AND e.place < p.place
                    AND e.null_pct <= 50 AND NOT e.is_constant
            ) THEN 'same_variance'
            ELSE 'kept'
        END AS verdict
    FROM profiles p
), positioned AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, split, column_name ORDER BY datetime) AS pos FROM numbers
), known AS (
    SELECT * FROM positioned WHERE value IS NOT NULL
), filled AS (
    SELECT p.*,
        coalesce(p.value, a.value + (b.value - a.value) * (p.pos - a.pos) / (b.pos - a.pos), a.value, b.value) AS filled
    FROM positioned p
    ASOF LEFT JOIN known a
        ON a.station_id = p.station_id AND a.split = p.split AND a.column_name = p.column_name AND a.pos <= p.pos
    ASOF LEFT JOIN known b
        ON b.station_id = p.station_id AND b.split = p.split AND b.column_name = p.column_name AND b.pos >= p.pos
), features AS (
    SELECT *, regexp_replace(lower(column_name || '_' || value), '[ ,.-]', '_', 'g') AS feature FROM texts
)
SELECT station_id, datetime, split, column_name AS feature, filled AS feature_value
FROM filled JOIN verdicts USING (column_name)
WHERE verdict = 'kept'
UNION ALL
SELECT station_id, datetime, split, feature, 1
FROM features JOIN verdicts USING (column_name)
WHERE verdict = 'kept' AND feature IN (SELECT feature FROM features WHERE split = 'train')
