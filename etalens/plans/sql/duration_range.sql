WITH d AS (
    SELECT (epoch(strptime(actual_delivery_time, '%Y-%m-%d %H:%M:%S'))
            - epoch(strptime(created_at, '%Y-%m-%d %H:%M:%S'))) / 60.0 AS mins
    FROM delivery_orders
)
SELECT round(min(mins), 1) AS min_mins, round(max(mins), 0) AS max_mins,
       round(quantile_cont(mins, 0.5), 1) AS median_mins
FROM d WHERE mins IS NOT NULL
