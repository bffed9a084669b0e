WITH answers AS (
    SELECT response_id, station_id, if(json_valid(body), body, NULL) -> '$.days[*]' AS days
    FROM api_responses
    WHERE http_status = 200
), elements AS (
    SELECT response_id, station_id, generate_subscripts(days, 1)::INT AS day_no, unnest(days) AS day FROM answers
), dated AS (
    SELECT *, regexp_extract(day ->> 'datetime', '^\d{4}-\d\d-\d\d$') AS date_text FROM elements
)
SELECT response_id, day_no, station_id,
    try_strptime(date_text, '%Y-%m-%d')::DATE AS datetime,
    try_cast((day -> 'tempmax')::VARCHAR AS DOUBLE) AS tempmax,
    try_cast((day -> 'tempmin')::VARCHAR AS DOUBLE) AS tempmin,
    try_cast((day -> 'temp')::VARCHAR AS DOUBLE) AS temp,
    try_cast((day -> 'feelslikemax')::VARCHAR AS DOUBLE) AS feelslikemax,
    try_cast((day -> 'feelslikemin')::VARCHAR AS DOUBLE) AS feelslikemin,
    try_cast((day -> 'feelslike')::VARCHAR AS DOUBLE) AS feelslike,
    try_cast((day -> 'dew')::VARCHAR AS DOUBLE) AS dew,
    try_cast((day -> 'humidity')::VARCHAR AS DOUBLE) AS humidity,
    try_cast((day -> 'precip')::VARCHAR AS DOUBLE) AS precip,
    try_cast((day -> 'precipprob')::VARCHAR AS DOUBLE) AS precipprob,
    try_cast((day -> 'precipcover')::VARCHAR AS DOUBLE) AS precipcover,
    try_cast((day -> 'snow')::VARCHAR AS DOUBLE) AS snow,
    try_cast((day -> 'snowdepth')::VARCHAR AS DOUBLE) AS snowdepth,
    try_cast((day -> 'windgust')::VARCHAR AS DOUBLE) AS windgust,
    try_cast((day -> 'windspeed')::VARCHAR AS DOUBLE) AS windspeed,
    try_cast((day -> 'winddir')::VARCHAR AS DOUBLE) AS winddir,
    try_cast((day -> 'sealevelpressure')::VARCHAR AS DOUBLE) AS sealevelpressure,
    try_cast((day -> 'cloudcover')::VARCHAR AS DOUBLE) AS cloudcover,
    try_cast((day -> 'visibility')::VARCHAR AS DOUBLE) AS visibility,
    try_cast((day -> 'solarradiation')::VARCHAR AS DOUBLE) AS solarradiation,
    try_cast((day -> 'solarenergy')::VARCHAR AS DOUBLE) AS solarenergy,
    try_cast((day -> 'uvindex')::VARCHAR AS DOUBLE) AS uvindex,
    day ->> 'conditions' AS conditions,
    day ->> 'description' AS description,
    day ->> 'icon' AS icon,
    try_strptime(date_text || ' ' || regexp_extract(day ->> 'sunrise', '^\d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')
        AS sunrise,
    try_strptime(date_text || ' ' || regexp_extract(day ->> 'sunset', '^\d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')
        AS sunset,
    try_cast((day -> 'moonphase')::VARCHAR AS DOUBLE) AS moonphase
FROM dated
