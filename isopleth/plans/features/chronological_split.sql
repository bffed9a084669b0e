SELECT row_id, station_id, datetime,
    row_number() OVER (PARTITION BY station_id ORDER BY datetime, row_id) - 1 AS pos,
    if(pos < floor(0.8 * count(*) OVER (PARTITION BY station_id)), 'train', 'test') AS split
FROM obs_hourly
WHERE datetime IS NOT NULL
