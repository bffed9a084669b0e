WITH files AS (
    SELECT DISTINCT drop_id, station_id, grain, regexp_split_to_array(content, '\r?\n') AS lines
    FROM csv_drops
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
), everything AS (
    SELECT station_id, 'days' AS grain, 'before' AS part, datetime::TIMESTAMP AS datetime, temp FROM obs_daily
    UNION ALL
    SELECT station_id, 'hours', 'before', datetime, temp FROM obs_hourly
    UNION ALL
    SELECT station_id, grain, 'appended',
        if(grain = 'days', date_trunc('day', cell['datetime'].time), cell['datetime'].time), cell['temp'].number
    FROM records
    UNION ALL
    SELECT station_id, grain, 'rejected', NULL, NULL FROM lines WHERE len(fields) > len(header)
)
SELECT station_id, grain,
    count(*) FILTER (part = 'before') AS rows_before,
    count(*) FILTER (part = 'appended') AS rows_appended,
    count(*) FILTER (part = 'rejected') AS rows_rejected,
    rows_before + rows_appended AS rows_after,
    max(datetime) AS last_time,
    avg(temp) AS mean_temp
FROM everything
GROUP BY station_id, grain
