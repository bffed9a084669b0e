SELECT row_id, station_id, datetime, temp, humidity, precip, windspeed
FROM obs_hourly
WHERE datetime::DATE BETWEEN DATE '2025-06-30' - 60 AND DATE '2025-06-30'
