WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), pools AS (
    SELECT *, NOT bool_or(month(datetime) = month) OVER (PARTITION BY station_id, month) AS used_fallback
    FROM (SELECT station_id, datetime, temp, unnest(range(1, 13))::INT AS month FROM days)
    QUALIFY used_fallback OR month(datetime) = month
)
SELECT station_id, month, used_fallback, count(temp) AS n_values,
    round(min(temp)::DECIMAL(18, 6), 1)::DOUBLE AS temp_min,
    round(quantile_cont(temp, 0.25)::DECIMAL(18, 6), 1)::DOUBLE AS temp_p25,
    round(avg(temp)::DECIMAL(18, 6), 1)::DOUBLE AS temp_avg,
    round(quantile_cont(temp, 0.75)::DECIMAL(18, 6), 1)::DOUBLE AS temp_p75,
    round(max(temp)::DECIMAL(18, 6), 1)::DOUBLE AS temp_max
FROM pools
GROUP BY ALL
