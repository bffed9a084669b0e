WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), numbers AS (
    SELECT station_id, datetime,
        unnest([
            'tempmax', 'tempmin', 'feelslike', 'dew', 'humidity', 'precip', 'precipprob', 'precipcover',
            'windgust', 'windspeed', 'windspeedmean', 'windspeedmin', 'winddir', 'sealevelpressure',
            'cloudcover', 'solarradiation', 'solarenergy', 'uvindex'
        ]) AS column_name,
        unnest([
            tempmax, tempmin, feelslike, dew, humidity, precip, precipprob, precipcover, windgust, windspeed,
            windspeedmean, windspeedmin, winddir, sealevelpressure, cloudcover, solarradiation, solarenergy,
            uvindex
        ]) AS value
    FROM days
), positioned AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, column_name ORDER BY datetime) AS pos FROM numbers
), known AS (
    SELECT * FROM positioned WHERE value IS NOT NULL
), filled AS (
    SELECT p.*,
        coalesce(p.value, a.value + (b.value - a.value) * (p.pos - a.pos) / (b.pos - a.pos), a.value, b.value) AS filled
    FROM positioned p
    ASOF LEFT JOIN known a
        ON a.station_id = p.station_id AND a.column_name = p.column_name AND a.pos <= p.pos
    ASOF LEFT JOIN known b
        ON b.station_id = p.station_id AND b.column_name = p.column_name AND b.pos >= p.pos
)
SELECT station_id, datetime,
    max(filled) FILTER (column_name = 'tempmax') AS tempmax,
    max(filled) FILTER (column_name = 'tempmin') AS tempmin,
    max(filled) FILTER (column_name = 'feelslike') AS feelslike,
    max(filled) FILTER (column_name = 'dew') AS dew,
    max(filled) FILTER (column_name = 'humidity') AS humidity,
    max(filled) FILTER (column_name = 'precip') AS precip,
    max(filled) FILTER (column_name = 'precipprob') AS precipprob,
    max(filled) FILTER (column_name = 'precipcover') AS precipcover,
    max(filled) FILTER (column_name = 'windgust') AS windgust,
    max(filled) FILTER (column_name = 'windspeed') AS windspeed,
    max(filled) FILTER (column_name = 'windspeedmean') AS windspeedmean,
    max(filled) FILTER (column_name = 'windspeedmin') AS windspeedmin,
    max(filled) FILTER (column_name = 'winddir') AS winddir,
    max(filled) FILTER (column_name = 'sealevelpressure') AS sealevelpressure,
    max(filled) FILTER (column_name = 'cloudcover') AS cloudcover,
    max(filled) FILTER (column_name = 'solarradiation') AS solarradiation,
    max(filled) FILTER (column_name = 'solarenergy') AS solarenergy,
    max(filled) FILTER (column_name = 'uvindex') AS uvindex,
    (count(filled) - count(value))::INT AS n_filled
FROM filled
GROUP BY ALL
