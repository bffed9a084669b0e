SELECT station_id, measure, count(*) AS total_samples, min(datetime) AS start_date, max(datetime) AS end_date,
    (end_date - start_date)::INT AS span_days,
    round(avg(value)::DECIMAL(18, 6), 2)::DOUBLE AS mean_value,
    round(stddev_samp(value)::DECIMAL(18, 6), 2)::DOUBLE AS std_value,
    round(min(value)::DECIMAL(18, 6), 2)::DOUBLE AS min_value,
    round(max(value)::DECIMAL(18, 6), 2)::DOUBLE AS max_value
FROM (
    SELECT station_id, datetime,
        unnest(['temp', 'tempmax', 'tempmin']) AS measure, unnest([temp, tempmax, tempmin]) AS value
    FROM obs_daily
)
GROUP BY station_id, measure
