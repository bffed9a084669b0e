WITH files AS (
    SELECT DISTINCT drop_id, station_id, grain, regexp_split_to_array(content, '\r?\n') AS lines
    FROM csv_drops
    WHERE grain = 'days'
), split_files AS (
    SELECT drop_id, station_id, grain,
        [regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) FOR line IN lines[:1]][1] AS header,
        [regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) FOR line IN lines[2:] IF line <> ''] AS body
    FROM files
), lines AS (
    SELECT drop_id, station_id, grain, header, generate_subscripts(body, 1)::INT AS line_no, unnest(body) AS fields
    FROM split_files
), cells AS (
    SELECT drop_id, station_id, grain, line_no, lower(trim(unnest(header), ' "')) AS heading, unnest(fields) AS field
    FROM lines
    WHERE len(fields) <= len(header)
), typed AS (
    SELECT *,
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '') AS as_text,
        if(isfinite(try_cast(as_text AS DOUBLE)), try_cast(as_text AS DOUBLE), NULL) AS as_number,
        if(regexp_full_match(as_text, '(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})([T ]\d\d?:\d\d(:\d\d)?)?'),
            try_strptime(replace(as_text, 'T', ' '), [
                '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S'
            ]), NULL) AS as_time
    FROM cells
), records AS (
    SELECT drop_id, station_id, grain, line_no,
        map_from_entries(list((heading, {'text': as_text, 'number': as_number, 'time': as_time}))) AS cell
    FROM typed
    GROUP BY ALL
)
SELECT drop_id, line_no, station_id,
    cell['name'].text AS name,
    cell['address'].text AS address,
    cell['resolvedaddress'].text AS resolvedaddress,
    cell['latitude'].number AS latitude,
    cell['longitude'].number AS longitude,
    cell['datetime'].time::DATE AS datetime,
    (coalesce(cell['tempmax'], cell['temp_max'])).number AS tempmax,
    (coalesce(cell['tempmin'], cell['temp_min'])).number AS tempmin,
    cell['temp'].number AS temp,
    cell['feelslikemax'].number AS feelslikemax,
    cell['feelslikemin'].number AS feelslikemin,
    cell['feelslike'].number AS feelslike,
    cell['dew'].number AS dew,
    cell['humidity'].number AS humidity,
    cell['precip'].number AS precip,
    cell['precipprob'].number AS precipprob,
    cell['precipcover'].number AS precipcover,
    cell['preciptype'].text AS preciptype,
    cell['windgust'].number AS windgust,
    (coalesce(cell['windspeed'], cell['wind_speed'], cell['wind'])).number AS windspeed,
    cell['windspeedmax'].number AS windspeedmax,
    cell['windspeedmean'].number AS windspeedmean,
    cell['windspeedmin'].number AS windspeedmin,
    cell['winddir'].number AS winddir,
    cell['sealevelpressure'].number AS sealevelpressure,
    (coalesce(cell['cloudcover'], cell['cloud'])).number AS cloudcover,
    cell['visibility'].number AS visibility,
    (coalesce(cell['solarradiation'], cell['solar_radiation'])).number AS solarradiation,
    cell['solarenergy'].number AS solarenergy,
    cell['uvindex'].number AS uvindex,
    cell['severerisk'].number AS severerisk,
    cell['sunrise'].time AS sunrise,
    cell['sunset'].time AS sunset,
    cell['moonphase'].number AS moonphase,
    cell['conditions'].text AS conditions,
    cell['description'].text AS description,
    cell['icon'].text AS icon,
    cell['source'].text AS source
FROM records
