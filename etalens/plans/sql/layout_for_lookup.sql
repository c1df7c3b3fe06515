SELECT id, market_id, created_at, actual_delivery_time, store_id, store_primary_category, order_protocol,
       total_items, subtotal, num_distinct_items, min_item_price, max_item_price, total_onshift_dashers,
       total_busy_dashers, total_outstanding_orders, estimated_order_place_duration,
       estimated_store_to_consumer_driving_duration, actual_duration_min, estimated_total_duration,
       eta_error_min, hour_of_day, day_of_week, is_weekend, is_peak_hour, dasher_util_ratio, is_on_time,
       is_eta_breach
FROM warehouse_deliveries
