SELECT store_primary_category, count(*) AS total_orders,
       round(avg(actual_duration_min), 2) AS avg_delivery_min,
       round(avg(abs(eta_error_min)), 2) AS mae,
       round(avg(CASE WHEN is_on_time THEN 100.0 ELSE 0.0 END), 2) AS on_time_pct,
       round(avg(subtotal / 100.0), 2) AS avg_order_value
FROM warehouse_deliveries GROUP BY store_primary_category
ORDER BY total_orders DESC, store_primary_category NULLS LAST LIMIT 15
