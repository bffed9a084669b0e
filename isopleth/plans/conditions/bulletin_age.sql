WITH ages AS (
    SELECT DISTINCT bulletin_id, station_id,
        floor(epoch(received_at - updated_at) / 60 + 0.5)::BIGINT AS m,
        floor(m / 60 + 0.5)::BIGINT AS h,
        floor(h / 24 + 0.5)::BIGINT AS d
    FROM bulletins
)
SELECT bulletin_id, station_id, m AS age_minutes,
    CASE
        WHEN m IS NULL THEN 'Awaiting update'
        WHEN m <= 1 THEN 'Updated just now'
        WHEN m < 60 THEN 'Updated ' || m || ' minutes ago'
        WHEN h < 24 THEN 'Updated ' || h || if(h = 1, ' hour ago', ' hours ago')
        ELSE 'Updated ' || d || if(d = 1, ' day ago', ' days ago')
    END AS age_label
FROM ages
