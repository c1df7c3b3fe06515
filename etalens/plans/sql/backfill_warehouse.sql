WITH minutes AS (
SELECT *, (epoch_us(actual_delivery_time) - epoch_us(created_at)) / 6e7 AS actual_min,
       (estimated_order_place_duration + coalesce(estimated_store_to_consumer_driving_duration, 0)) / 60 AS estimated_min
FROM warehouse_deliveries
)
SELECT id, market_id, store_id, store_primary_category, order_protocol, created_at, actual_delivery_time, total_items,
       subtotal, num_distinct_items, min_item_price, max_item_price, total_onshift_dashers, total_busy_dashers,
       total_outstanding_orders, estimated_order_place_duration, estimated_store_to_consumer_driving_duration,
       actual_min AS actual_duration_min, estimated_min AS estimated_total_duration, actual_min - estimated_min AS eta_error_min,
       hour(created_at) AS hour_of_day, dayname(created_at) AS day_of_week, isodow(created_at) >= 6 AS is_weekend,
       hour(created_at) IN (1, 2, 3, 4, 19, 20) AS is_peak_hour,
       total_busy_dashers / nullif(total_onshift_dashers, 0) AS dasher_util_ratio,
       abs(actual_min - estimated_min) <= 10 AS is_on_time, actual_min - estimated_min > 15 AS is_eta_breach
FROM minutes
