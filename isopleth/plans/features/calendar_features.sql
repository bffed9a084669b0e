SELECT row_id, station_id, datetime,
    dayofyear(datetime)::INT AS dayofyear,
    month(datetime)::INT AS month,
    (isodow(datetime) - 1)::INT AS weekday,
    (isodow(datetime) >= 6)::INT AS is_weekend,
    quarter(datetime)::INT AS quarter,
    sin(2 * pi() * dayofyear(datetime) / 365.25) AS sin_day,
    cos(2 * pi() * dayofyear(datetime) / 365.25) AS cos_day,
    sin(2 * pi() * (month(datetime) - 1) / 12) AS sin_month,
    cos(2 * pi() * (month(datetime) - 1) / 12) AS cos_month,
    (month(datetime) IN (12, 1, 2, 3))::INT AS season_dry,
    (month(datetime) IN (4, 5))::INT AS season_transition1,
    (month(datetime) BETWEEN 6 AND 10)::INT AS season_wet,
    (month(datetime) = 11)::INT AS season_transition2,
    epoch(sunset - sunrise) / 3600 AS daylighthour
FROM obs_daily
WHERE datetime IS NOT NULL
