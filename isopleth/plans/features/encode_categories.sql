WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), split_days AS (
    SELECT *,
        if(row_number() OVER (PARTITION BY station_id ORDER BY datetime)
            <= floor(0.8 * count(*) OVER (PARTITION BY station_id)), 'train', 'test') AS split
    FROM days
), named AS (
    SELECT station_id, datetime, split, [
        regexp_replace(lower('conditions_' || conditions), '[ ,.-]', '_', 'g'),
        regexp_replace(lower('icon_' || icon), '[ ,.-]', '_', 'g')
    ] AS features
    FROM split_days
), seen AS (
    SELECT DISTINCT unnest(features) AS feature FROM named WHERE split = 'train'
), with_vocabulary AS (
    SELECT *, (SELECT coalesce(list(feature ORDER BY feature), []) FROM seen WHERE feature IS NOT NULL) AS vocabulary
    FROM named
)
SELECT station_id, datetime, split,
    [list_contains(features, word)::INT FOR word IN vocabulary] AS indicators,
    [word FOR word IN vocabulary IF list_contains(features, word)] AS active_features
FROM with_vocabulary
