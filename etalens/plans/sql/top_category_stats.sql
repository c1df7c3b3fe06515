WITH g AS (
    SELECT store_primary_category, count(*) AS orders, avg(actual_duration_mins) AS avg_time,
           avg(abs_error) AS mae, avg(CASE WHEN abs_error <= 10 THEN 100.0 ELSE 0.0 END) AS on_time
    FROM cleaned GROUP BY store_primary_category
    ORDER BY orders DESC, store_primary_category LIMIT 12
)
SELECT * FROM g ORDER BY avg_time, store_primary_category
