WITH sectors AS (
    SELECT station_id, ((floor(winddir / 22.5 + 0.5)::BIGINT % 16 + 16) % 16)::INT AS sector,
        count(*) AS n_readings, avg(windspeed) AS mean_windspeed
    FROM obs_hourly
    WHERE winddir IS NOT NULL
    GROUP BY ALL
), named AS (
    SELECT *, string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW', ' ')[sector + 1] AS compass
    FROM sectors
)
SELECT station_id, sector, compass,
    trim(replace(replace(replace(replace(compass, 'N', 'North '), 'E', 'East '), 'S', 'South '), 'W', 'West '))
        AS compass_name,
    n_readings,
    n_readings / sum(n_readings) OVER (PARTITION BY station_id) AS reading_share,
    mean_windspeed
FROM named
