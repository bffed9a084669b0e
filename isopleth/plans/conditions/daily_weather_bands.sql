SELECT row_id, station_id, datetime,
    coalesce(CASE
        WHEN uvindex >= 11 THEN 'Extreme'
        WHEN uvindex >= 8 THEN 'Very High'
        WHEN uvindex >= 6 THEN 'High'
        WHEN uvindex >= 3 THEN 'Moderate'
        WHEN uvindex < 3 THEN 'Low'
    END, 'Unknown') AS uv_band,
    CASE
        WHEN humidity >= 80 THEN 'Tropical moisture'
        WHEN humidity >= 60 THEN 'Humid air'
        WHEN humidity >= 40 THEN 'Comfortable levels'
        WHEN humidity < 40 THEN 'Dry air'
    END AS humidity_band,
    CASE
        WHEN windspeed >= 40 THEN 'Strong winds'
        WHEN windspeed >= 25 THEN 'Breezy conditions'
        WHEN windspeed >= 10 THEN 'Light breeze'
        WHEN windspeed < 10 THEN 'Calm winds'
    END AS wind_band,
    CASE
        WHEN cloudcover >= 80 THEN 'Overcast skies'
        WHEN cloudcover >= 60 THEN 'Mostly cloudy'
        WHEN cloudcover >= 35 THEN 'Partly cloudy'
        WHEN cloudcover < 35 THEN 'Mostly clear'
    END AS cloud_band,
    CASE
        WHEN visibility >= 10 THEN 'Clear views'
        WHEN visibility >= 6 THEN 'Light haze'
        WHEN visibility >= 3 THEN 'Limited visibility'
        WHEN visibility < 3 THEN 'Very low visibility'
    END AS visibility_band,
    CASE
        WHEN severerisk >= 80 THEN 'High'
        WHEN severerisk >= 60 THEN 'Elevated'
        WHEN severerisk >= 40 THEN 'Moderate'
        WHEN severerisk < 40 THEN 'Low'
    END AS risk_band
FROM obs_daily
