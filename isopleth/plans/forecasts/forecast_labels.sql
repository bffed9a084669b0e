SELECT forecast_id,
    coalesce(round(temp_avg::DECIMAL(18, 6), 1) || '°C', '—') AS temp_text,
    strftime(target_date, '%A, %b %-d')
        || if(day(target_date) BETWEEN 11 AND 13, 'th', coalesce(['st', 'nd', 'rd'][day(target_date) % 10], 'th'))
        || coalesce(' (' || round(temp_avg::DECIMAL(18, 6), 1) || '°C)', '') AS long_label,
    strftime(target_date, '%a, %b %-d, %Y') AS short_label,
    coalesce(
        [
            weekday FOR weekday IN ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']
            IF lower(weekday[:3]) = lower(trim(day_label)[:3])
        ][1],
        array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(day_label)), ' ')], ' ')
    ) AS day_name,
    CASE
        WHEN temp_avg >= 35 THEN 'Heatwave alert'
        WHEN temp_avg >= 32 THEN 'Sweltering stretch'
        WHEN temp_avg >= 29 THEN 'Tropical toastiness'
        WHEN temp_avg >= 26 THEN 'Balmy comfort'
        WHEN temp_avg < 26 THEN 'Cooler break'
    END AS tagline
FROM issued_forecasts
