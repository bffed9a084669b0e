SELECT row_id, station_id, datetime,
    nullif([trim(kind) FOR kind IN string_split(preciptype, ',') IF trim(kind) <> ''], []) AS precip_types,
    CASE
        WHEN precipprob >= 70 THEN 'Likely ' || coalesce(array_to_string(precip_types, ' & '), 'showers')
        WHEN precipprob >= 40 THEN coalesce('Possible ' || array_to_string(precip_types, ' & '), 'Scattered showers')
        WHEN precipprob < 40 THEN 'Low chance of rain'
    END AS rain_label,
    if(precipprob IS NULL, NULL, least(100, greatest(0, round(precipprob))))::INT AS rain_pct,
    CASE
        WHEN moonphase <= 0.1 OR moonphase >= 0.9 THEN 'New Moon'
        WHEN moonphase BETWEEN 0.2 AND 0.3 THEN 'First Quarter'
        WHEN moonphase BETWEEN 0.45 AND 0.55 THEN 'Full Moon'
        WHEN moonphase BETWEEN 0.7 AND 0.8 THEN 'Last Quarter'
        WHEN moonphase < 0.5 THEN 'Waxing Gibbous'
        WHEN moonphase >= 0.5 THEN 'Waning Gibbous'
    END AS moon_label
FROM obs_daily
