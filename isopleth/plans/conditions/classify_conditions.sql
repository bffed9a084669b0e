SELECT bulletin_id, station_id,
    CASE
        WHEN words LIKE '%thunder%' THEN 'thunderstorm'
        WHEN words LIKE '%rain%' THEN 'rain'
        WHEN words NOT LIKE '%cloud%' AND regexp_matches(words, 'sun|clear') THEN 'clear-day'
        ELSE 'cloudy'
    END AS icon,
    CASE
        WHEN words LIKE '%clear%' THEN 20
        WHEN words LIKE '%mostly sunny%' THEN 30
        WHEN words LIKE '%partly%' THEN 50
        WHEN words LIKE '%cloud%' THEN 70
        WHEN words <> '' THEN 80
    END AS cloud_estimate,
    CASE
        WHEN regexp_matches(words, 'storm|thunder') THEN 'storm'
        WHEN regexp_matches(words, 'rain|drizzle|shower') THEN 'rain'
        WHEN NOT regexp_matches(words, 'cloud|overcast|fog') AND regexp_matches(words, 'sun|clear|fair') THEN 'clear'
        ELSE 'cloud'
    END AS sky_class,
    nullif([
        if(word = 'storm', 'thunderstorm', word)
        FOR word IN ['rain', 'drizzle', 'storm', 'hail'] IF contains(words, word)
    ], []) AS precip_types,
    coalesce(hour(updated_at) >= 19 OR hour(updated_at) < 6, false) AS is_night
FROM (SELECT DISTINCT bulletin_id, station_id, updated_at, lower(conditions) AS words FROM bulletins)
