WITH latest AS (
    SELECT *,
        try_cast(regexp_extract(regexp_replace(wind, ',', '.'), '[0-9.]+') AS DOUBLE) AS speed,
        [
            word FOR word IN regexp_extract_all(upper(wind), '[A-Z]+')
            IF word IN ('N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW')
        ][1] AS point,
        90 - 3.5 * abs(temperature - 27) - if(humidity > 55, 0.8 * (humidity - 55), 0.4 * (55 - humidity)) AS points,
        round(points::DECIMAL(18, 6)) AS score
    FROM bulletins
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY received_at DESC, bulletin_id DESC) = 1
)
SELECT station_id, bulletin_id,
    coalesce(regexp_replace(trim(place), 'HCMC', 'Ho Chi Minh City', 'gi'), 'Unknown location') AS place,
    coalesce(strftime(updated_at, '%A, %B %-d'), 'Today') AS date_label,
    strftime(updated_at, '%A, %b %-d, %-I:%M %p') AS time_label,
    coalesce(round(temperature::DECIMAL(18, 6), 1) || '°C', '—') AS temp_text,
    coalesce(round(feels_like::DECIMAL(18, 6), 1) || '°C', temp_text) AS feels_like_text,
    MAP {
        'N': 'North', 'NE': 'North East', 'E': 'East', 'SE': 'South East',
        'S': 'South', 'SW': 'South West', 'W': 'West', 'NW': 'North West'
    }[point] AS wind_from,
    CASE
        WHEN speed >= 40 THEN 'Strong winds'
        WHEN speed >= 25 THEN 'Breezy conditions'
        WHEN speed >= 10 THEN 'Light breeze'
        WHEN speed < 10 THEN 'Calm winds'
    END AS wind_band,
    CASE
        WHEN score >= 75 THEN 'Comfortable'
        WHEN score >= 55 THEN 'Manageable'
        WHEN score >= 35 THEN 'Humid and muggy'
        WHEN score < 35 THEN 'Oppressive'
        ELSE 'Pending'
    END AS comfort
FROM latest
