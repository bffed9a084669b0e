WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
)
SELECT station_id, datetime, cloudcover AS x_value, temp AS y_value, humidity AS color_value,
    (humidity - 50) / (95 - 50) AS color_share, 240 * (1 - color_share) AS hue
FROM days
