SELECT CASE WHEN is_peak THEN 'Peak Hours' ELSE 'Off-Peak' END AS period, count(*) AS orders,
       round(avg(actual_duration_mins), 2) AS avg_delivery, round(avg(abs(eta_error_mins)), 2) AS mae,
       round(avg(CASE WHEN abs(eta_error_mins) <= 10 THEN 100.0 ELSE 0.0 END), 1) AS on_time_pct
FROM cleaned GROUP BY is_peak
