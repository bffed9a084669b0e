WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), recent AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC) AS recency FROM days
), answers AS (
    SELECT request_id, station_id,
        CASE WHEN bool_or(datetime = on_date) THEN 'day' WHEN count(datetime) > 0 THEN 'recent' ELSE 'no_data' END
            AS basis,
        if(basis = 'day', max(temp) FILTER (datetime = on_date), avg(temp) FILTER (recency <= 7)) AS degrees
    FROM history_requests LEFT JOIN recent USING (station_id)
    WHERE endpoint = 'explain'
    GROUP BY request_id, station_id
)
SELECT request_id, station_id, basis,
    round((degrees - 2)::DECIMAL(18, 6), 1)::DOUBLE AS base_value,
    round(degrees::DECIMAL(18, 6), 1)::DOUBLE AS final_prediction
FROM answers
