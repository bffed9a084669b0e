SELECT station_id, datetime::DATE AS obs_date, count(*) AS n_readings,
    avg(temp) AS temp_mean, min(temp) AS temp_min, max(temp) AS temp_max, stddev_samp(temp) AS temp_std,
    avg(humidity) AS humidity_mean, stddev_samp(humidity) AS humidity_std, avg(pressure) AS pressure_mean,
    avg(windspeed) AS windspeed_mean, max(windspeed) AS windspeed_max, avg(cloudcover) AS cloudcover_mean,
    avg(feelslike) AS feelslike_mean, avg(dew) AS dew_mean, coalesce(sum(precip), 0) AS precip_sum,
    avg(precipprob) AS precipprob_mean
FROM obs_hourly
WHERE datetime IS NOT NULL
GROUP BY ALL
