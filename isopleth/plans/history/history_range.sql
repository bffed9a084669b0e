SELECT station_id, min(datetime) AS min_date, max(datetime) AS max_date,
    count(row_id) AS n_rows, count(DISTINCT datetime) AS n_dates,
    coalesce(max_date - min_date + 1 - n_dates, 0) AS missing_dates
FROM stations LEFT JOIN obs_daily USING (station_id)
GROUP BY station_id
