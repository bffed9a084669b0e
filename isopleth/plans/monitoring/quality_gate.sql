WITH figures AS (
    SELECT station_id, count(row_id) AS n_rows, (max(datetime) - min(datetime))::INT AS span_days,
        100 * (n_rows - least(count(datetime), count(temp), count(tempmax), count(tempmin), count(humidity)))
            / nullif(n_rows, 0) AS max_null_pct,
        n_rows - count(DISTINCT coalesce(datetime::VARCHAR, 'undated')) FILTER (row_id IS NOT NULL) AS duplicate_dates
    FROM stations LEFT JOIN obs_daily USING (station_id)
    GROUP BY station_id
), judged AS (
    SELECT *,
        CASE
            WHEN n_rows = 0 THEN 'empty'
            WHEN span_days < 365 THEN 'short_range'
            WHEN max_null_pct > 80 THEN 'too_many_nulls'
            WHEN duplicate_dates > 0 THEN 'duplicate_dates'
            ELSE 'ok'
        END AS reason
    FROM figures
)
SELECT station_id, reason = 'ok' AS is_valid, reason, n_rows, span_days, max_null_pct, duplicate_dates FROM judged
