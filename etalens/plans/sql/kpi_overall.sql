SELECT count(*) AS total_orders,
       round(avg(actual_duration_min), 2) AS avg_actual_min,
       round(avg(estimated_total_duration), 2) AS avg_estimated_min,
       round(avg(abs(eta_error_min)), 2) AS mae_minutes,
       round(avg(abs(eta_error_min) / nullif(actual_duration_min, 0) * 100), 2) AS mape_pct,
       round(avg(CASE WHEN is_on_time THEN 100.0 ELSE 0.0 END), 2) AS on_time_rate_pct,
       round(avg(CASE WHEN is_eta_breach THEN 100.0 ELSE 0.0 END), 2) AS breach_rate_pct,
       round(avg(CASE WHEN is_peak_hour THEN CASE WHEN is_on_time THEN 100.0 ELSE 0.0 END END), 2) AS peak_on_time_pct,
       round(avg(dasher_util_ratio) * 100, 2) AS avg_dasher_util_pct,
       round(quantile_cont(actual_duration_min, 0.5), 2) AS median_delivery_min
FROM warehouse_deliveries
