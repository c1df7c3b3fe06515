-- The 27-column warehouse rows built from the cleaned orders, used as the CTE `built`.
SELECT id, market_id, created_at, actual_delivery_time, store_id, store_primary_category, order_protocol,
       total_items, subtotal, num_distinct_items, min_item_price, max_item_price, total_onshift_dashers,
       total_busy_dashers, total_outstanding_orders, estimated_order_place_duration,
       estimated_store_to_consumer_driving_duration,
       actual_duration_mins AS actual_duration_min, estimated_total_mins AS estimated_total_duration,
       eta_error_mins AS eta_error_min, hour_of_day, day_of_week,
       isodow(created_at) >= 6 AS is_weekend, is_peak AS is_peak_hour,
       total_busy_dashers / nullif(total_onshift_dashers, 0) AS dasher_util_ratio,
       abs(eta_error_mins) <= 10 AS is_on_time, eta_error_mins > 15 AS is_eta_breach
FROM cleaned_ids
