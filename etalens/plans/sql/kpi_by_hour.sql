SELECT hour_of_day, count(*) AS total_orders,
       round(avg(actual_duration_min), 2) AS avg_actual_min,
       round(avg(abs(eta_error_min)), 2) AS mae,
       round(avg(CASE WHEN is_on_time THEN 100.0 ELSE 0.0 END), 2) AS on_time_pct,
       round(avg(dasher_util_ratio) * 100, 2) AS avg_util_pct
FROM warehouse_deliveries GROUP BY hour_of_day ORDER BY hour_of_day NULLS LAST
