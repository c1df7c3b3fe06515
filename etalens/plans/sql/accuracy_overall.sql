SELECT count(*) AS total_orders,
       round(avg(actual_duration_mins), 2) AS avg_actual_mins,
       round(avg(abs(eta_error_mins)), 2) AS mae_mins,
       round(avg(abs(eta_error_mins) / actual_duration_mins * 100), 1) AS mape_pct,
       round(avg(CASE WHEN abs(eta_error_mins) <= 10 THEN 100.0 ELSE 0.0 END), 1) AS on_time_pct,
       round(avg(CASE WHEN eta_error_mins > 15 THEN 100.0 ELSE 0.0 END), 1) AS breach_rate_pct
FROM cleaned
