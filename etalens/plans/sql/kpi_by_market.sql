SELECT market_id, count(*) AS total_orders,
       round(avg(actual_duration_min), 2) AS avg_actual_min,
       round(avg(abs(eta_error_min)), 2) AS mae,
       round(avg(abs(eta_error_min) / nullif(actual_duration_min, 0) * 100), 2) AS mape_pct,
       round(avg(CASE WHEN is_on_time THEN 100.0 ELSE 0.0 END), 2) AS on_time_pct,
       round(avg(CASE WHEN is_eta_breach THEN 100.0 ELSE 0.0 END), 2) AS breach_pct,
       round(avg(dasher_util_ratio) * 100, 2) AS avg_util_pct
FROM warehouse_deliveries GROUP BY market_id ORDER BY total_orders DESC, market_id NULLS LAST
