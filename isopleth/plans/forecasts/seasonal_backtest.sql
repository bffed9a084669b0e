WITH days AS (
    SELECT * FROM obs_daily
    WHERE datetime IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, datetime)
), split_days AS (
    SELECT *,
        if(row_number() OVER (PARTITION BY station_id ORDER BY datetime)
            <= floor(0.8 * count(*) OVER (PARTITION BY station_id)), 'train', 'test') AS split
    FROM days
), origins AS (
    SELECT station_id, datetime AS origin, split,
        avg(temp) OVER (PARTITION BY station_id ORDER BY datetime ROWS 6 PRECEDING)
            + 1.5 * sin(2 * pi() * dayofyear(datetime) / 365.25) AS level
    FROM split_days
), pairs AS (
    SELECT datetime - origin AS h, split, temp AS actual, level + 0.2 * h - temp AS error
    FROM origins JOIN days USING (station_id)
    WHERE h BETWEEN 1 AND 5 AND error IS NOT NULL
), errors AS (
    SELECT h, split, count(*) AS n, avg(abs(error)) AS mae, avg(error * error) AS mse, sqrt(mse) AS rmse,
        if(min(actual) < max(actual), 1 - mse / var_pop(actual), NULL) AS r2
    FROM pairs
    GROUP BY h, split
), horizons AS (
    SELECT 'd' || wanted.h AS horizon, coalesce(a.n, 0) AS n_train, coalesce(b.n, 0) AS n_test,
        a.rmse AS rmse_train, b.rmse AS rmse_test, abs(b.rmse - a.rmse) AS rmse_gap,
        a.mae AS mae_train, b.mae AS mae_test, abs(b.mae - a.mae) AS mae_gap,
        a.mse AS mse_train, b.mse AS mse_test, abs(b.mse - a.mse) AS mse_gap,
        a.r2 AS r2_train, b.r2 AS r2_test, abs(b.r2 - a.r2) AS r2_gap
    FROM range(1, 6) wanted(h)
    LEFT JOIN errors a ON a.h = wanted.h AND a.split = 'train'
    LEFT JOIN errors b ON b.h = wanted.h AND b.split = 'test'
)
SELECT * FROM horizons
UNION ALL
SELECT 'AVG_5_DAYS', sum(n_train)::BIGINT, sum(n_test)::BIGINT, avg(COLUMNS(* EXCLUDE (horizon, n_train, n_test)))
FROM horizons
