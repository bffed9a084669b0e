WITH readings AS (
    SELECT * FROM obs_hourly
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), numbers AS (
    SELECT station_id, datetime,
        unnest([
            'temp', 'humidity', 'pressure', 'windspeed', 'cloudcover'
        ]) AS column_name,
        unnest([
            temp, humidity, pressure, windspeed, cloudcover
        ]) AS value
    FROM readings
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
    max(filled) FILTER (column_name = 'temp') AS temp,
    max(filled) FILTER (column_name = 'humidity') AS humidity,
    max(filled) FILTER (column_name = 'pressure') AS pressure,
    max(filled) FILTER (column_name = 'windspeed') AS windspeed,
    max(filled) FILTER (column_name = 'cloudcover') AS cloudcover,
    (count(filled) - count(value))::INT AS n_filled
FROM filled
GROUP BY ALL
