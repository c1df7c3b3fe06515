SELECT store_primary_category, hour_of_day, count(*) AS total_orders,
       round(avg(CASE WHEN is_eta_breach THEN 100.0 ELSE 0.0 END), 2) AS breach_pct,
       round(avg(CASE WHEN is_on_time THEN 100.0 ELSE 0.0 END), 2) AS on_time_pct,
       round(avg(abs(eta_error_min)), 2) AS mae
FROM warehouse_deliveries GROUP BY store_primary_category, hour_of_day
ORDER BY store_primary_category NULLS LAST, hour_of_day NULLS LAST
