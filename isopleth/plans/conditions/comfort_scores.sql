WITH scored AS (
    SELECT row_id, station_id, datetime, uvindex,
        90 - 3.5 * abs(temp - 27) - if(humidity > 55, 0.8 * (humidity - 55), 0.4 * (55 - humidity)) AS points,
        if(points IS NULL, 55, round(least(100, greatest(0, points))::DECIMAL(18, 6)))::INT AS score,
        max(temp) OVER (PARTITION BY station_id, datetime::DATE) AS day_peak
    FROM obs_hourly
    WHERE datetime IS NOT NULL
), advised AS (
    SELECT *,
        CASE
            WHEN uvindex >= 8 THEN 'sunglasses'
            WHEN uvindex >= 6 THEN 'sunscreen'
            WHEN uvindex >= 3 THEN 'light_protection'
            WHEN uvindex < 3 THEN 'minimal_protection'
        END AS sun_tip,
        CASE WHEN score >= 60 THEN 'evening_walk' WHEN day_peak >= 32 THEN 'avoid_heat' ELSE 'hydrate' END AS plan_tip
    FROM scored
)
SELECT row_id, station_id, datetime, score,
    if(points IS NULL, 'Pending', CASE
        WHEN score >= 75 THEN 'Comfortable'
        WHEN score >= 55 THEN 'Manageable'
        WHEN score >= 35 THEN 'Humid and muggy'
        WHEN score < 35 THEN 'Oppressive'
    END) AS comfort,
    [tip FOR tip IN [sun_tip, plan_tip] IF tip IS NOT NULL] AS tips
FROM advised
