SELECT market_id, count(*) AS orders, avg(actual_duration_mins) AS avg_time, avg(abs_error) AS mae,
       avg(CASE WHEN abs_error <= 10 THEN 100.0 ELSE 0.0 END) AS on_time, avg(dasher_utilization) AS avg_util
FROM cleaned GROUP BY market_id ORDER BY market_id
