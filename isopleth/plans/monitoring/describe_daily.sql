WITH numbers AS (
    SELECT
        unnest([
            'tempmax', 'tempmin', 'temp', 'feelslikemax', 'feelslikemin', 'feelslike', 'dew', 'humidity',
            'precip', 'precipprob', 'precipcover', 'windgust', 'windspeed', 'windspeedmax', 'windspeedmean',
            'windspeedmin', 'winddir', 'sealevelpressure', 'cloudcover', 'visibility', 'solarradiation',
            'solarenergy', 'uvindex', 'severerisk', 'moonphase'
        ]) AS column_name,
        unnest([
            tempmax, tempmin, temp, feelslikemax, feelslikemin, feelslike, dew, humidity, precip, precipprob,
            precipcover, windgust, windspeed, windspeedmax, windspeedmean, windspeedmin, winddir,
            sealevelpressure, cloudcover, visibility, solarradiation, solarenergy, uvindex, severerisk,
            moonphase
        ]) AS value
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM obs_daily)
)
SELECT column_name, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM numbers
GROUP BY column_name
