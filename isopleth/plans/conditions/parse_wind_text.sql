WITH texts AS (
    SELECT DISTINCT bulletin_id, station_id,
        regexp_extract(regexp_replace(wind, ',', '.'), '[0-9.]+') AS digits,
        [
            list_position(['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'], upper(word))
            FOR word IN regexp_extract_all(wind, '[A-Za-z]+')
        ] AS points
    FROM bulletins
)
SELECT bulletin_id, station_id,
    if(regexp_full_match(digits, '\d+\.?\d*|\.\d+'), digits, NULL)::DOUBLE AS wind_speed,
    (45 * ([point FOR point IN points IF point IS NOT NULL][1] - 1))::INT AS wind_degrees
FROM texts
