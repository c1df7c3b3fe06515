WITH p(position, column_name, data_type, non_null) AS (
SELECT 1, 'market_id', 'int', count(market_id) FROM cleaned
UNION ALL
SELECT 2, 'created_at', 'timestamp_ntz', count(created_at) FROM cleaned
UNION ALL
SELECT 3, 'actual_delivery_time', 'timestamp_ntz', count(actual_delivery_time) FROM cleaned
UNION ALL
SELECT 4, 'store_id', 'int', count(store_id) FROM cleaned
UNION ALL
SELECT 5, 'store_primary_category', 'string', count(store_primary_category) FROM cleaned
UNION ALL
SELECT 6, 'order_protocol', 'int', count(order_protocol) FROM cleaned
UNION ALL
SELECT 7, 'total_items', 'int', count(total_items) FROM cleaned
UNION ALL
SELECT 8, 'subtotal', 'int', count(subtotal) FROM cleaned
UNION ALL
SELECT 9, 'num_distinct_items', 'int', count(num_distinct_items) FROM cleaned
UNION ALL
SELECT 10, 'min_item_price', 'int', count(min_item_price) FROM cleaned
UNION ALL
SELECT 11, 'max_item_price', 'int', count(max_item_price) FROM cleaned
UNION ALL
SELECT 12, 'total_onshift_dashers', 'double', count(total_onshift_dashers) FROM cleaned
UNION ALL
SELECT 13, 'total_busy_dashers', 'double', count(total_busy_dashers) FROM cleaned
UNION ALL
SELECT 14, 'total_outstanding_orders', 'double', count(total_outstanding_orders) FROM cleaned
UNION ALL
SELECT 15, 'estimated_order_place_duration', 'int', count(estimated_order_place_duration) FROM cleaned
UNION ALL
SELECT 16, 'estimated_store_to_consumer_driving_duration', 'double', count(estimated_store_to_consumer_driving_duration) FROM cleaned
UNION ALL
SELECT 17, 'actual_duration_mins', 'double', count(actual_duration_mins) FROM cleaned
UNION ALL
SELECT 18, 'estimated_total_mins', 'double', count(estimated_total_mins) FROM cleaned
UNION ALL
SELECT 19, 'hour_of_day', 'int', count(hour_of_day) FROM cleaned
UNION ALL
SELECT 20, 'day_of_week', 'string', count(day_of_week) FROM cleaned
UNION ALL
SELECT 21, 'month', 'int', count(month) FROM cleaned
UNION ALL
SELECT 22, 'month_name', 'string', count(month_name) FROM cleaned
UNION ALL
SELECT 23, 'is_peak', 'boolean', count(is_peak) FROM cleaned
UNION ALL
SELECT 24, 'dasher_utilization', 'double', count(dasher_utilization) FROM cleaned
UNION ALL
SELECT 25, 'eta_error_mins', 'double', count(eta_error_mins) FROM cleaned
UNION ALL
SELECT 26, 'abs_error', 'double', count(abs_error) FROM cleaned
UNION ALL
SELECT 27, 'order_value_band', 'string', count(order_value_band) FROM cleaned
UNION ALL
SELECT 28, 'order_load_band', 'string', count(order_load_band) FROM cleaned
)
SELECT CAST(position AS INTEGER) AS position, column_name, data_type, non_null,
       (SELECT count(*) FROM cleaned) AS total_rows
FROM p ORDER BY position
