WITH archived AS (
    SELECT station_id, count(*) AS n, max(datetime) AS last_day FROM obs_daily GROUP BY station_id
), fetched AS (
    SELECT station_id, count(*) AS n, max(datetime) AS last_day,
        100 * (n - least(count(datetime), count(temp), count(tempmax), count(tempmin))) / n AS max_null_pct
    FROM daily_updates
    GROUP BY station_id
), unseen AS (
    SELECT station_id, count(DISTINCT datetime) AS n
    FROM daily_updates ANTI JOIN obs_daily USING (station_id, datetime)
    GROUP BY station_id
), figures AS (
    SELECT station_id, coalesce(a.n, 0) AS old_rows, coalesce(f.n, 0) AS new_rows, coalesce(u.n, 0) AS new_dates,
        (f.last_day - a.last_day)::INT AS days_newer, max_null_pct,
        CASE
            WHEN new_rows = 0 THEN 'no_new_data'
            WHEN old_rows = 0 THEN if(new_rows >= 30, 'initial', 'too_few_initial')
            WHEN new_dates < 30 THEN 'too_few_new'
            WHEN days_newer < 7 THEN 'not_recent'
            WHEN max_null_pct > 50 THEN 'too_many_nulls'
            ELSE 'triggered'
        END AS reason
    FROM stations
    LEFT JOIN archived a USING (station_id)
    LEFT JOIN fetched f USING (station_id)
    LEFT JOIN unseen u USING (station_id)
)
SELECT station_id, reason IN ('initial', 'triggered') AS should_retrain, reason, * EXCLUDE (station_id, reason)
FROM figures
