WITH t AS (
    SELECT strptime(created_at, '%Y-%m-%d %H:%M:%S') AS c,
           strptime(actual_delivery_time, '%Y-%m-%d %H:%M:%S') AS d
    FROM delivery_orders
)
SELECT count(*) AS rows_in,
       count(*) FILTER (WHERE c IS NULL OR d IS NULL) AS dropped_missing_time,
       count(*) FILTER (WHERE c IS NOT NULL AND d IS NOT NULL
                        AND NOT ((epoch(d) - epoch(c)) / 60.0 BETWEEN 5 AND 120)) AS dropped_outlier,
       count(*) FILTER (WHERE (epoch(d) - epoch(c)) / 60.0 BETWEEN 5 AND 120) AS rows_out
FROM t
