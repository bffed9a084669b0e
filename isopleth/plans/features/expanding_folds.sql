WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), numbered AS (
    SELECT station_id, datetime, row_number() OVER (PARTITION BY station_id ORDER BY datetime) - 1 AS pos,
        count(*) OVER (PARTITION BY station_id) AS n
    FROM days
)
SELECT station_id, fold, datetime, pos, if(pos < n - (5 - fold) * (n // 5), 'train', 'validate') AS fold_role
FROM (SELECT *, unnest([1, 2, 3, 4]) AS fold FROM numbered)
WHERE n >= 5 AND pos < n - (4 - fold) * (n // 5)
