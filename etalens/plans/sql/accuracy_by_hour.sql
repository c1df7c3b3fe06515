SELECT hour_of_day, count(*) AS orders,
       round(avg(actual_duration_mins), 2) AS avg_delivery_mins,
       round(avg(abs(eta_error_mins)), 2) AS mae,
       round(avg(CASE WHEN abs(eta_error_mins) <= 10 THEN 100.0 ELSE 0.0 END), 1) AS on_time_pct,
       CASE WHEN hour_of_day IN (11, 12, 13, 18, 19, 20, 21) THEN 'Peak' ELSE 'Off-Peak' END AS period
FROM cleaned GROUP BY hour_of_day ORDER BY hour_of_day
