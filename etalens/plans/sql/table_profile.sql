WITH p(position, column_name, data_type, non_null) AS (
SELECT 1, 'market_id', 'int', count(market_id) FROM delivery_orders
UNION ALL
SELECT 2, 'created_at', 'string', count(created_at) FROM delivery_orders
UNION ALL
SELECT 3, 'actual_delivery_time', 'string', count(actual_delivery_time) FROM delivery_orders
UNION ALL
SELECT 4, 'store_id', 'int', count(store_id) FROM delivery_orders
UNION ALL
SELECT 5, 'store_primary_category', 'string', count(store_primary_category) FROM delivery_orders
UNION ALL
SELECT 6, 'order_protocol', 'int', count(order_protocol) FROM delivery_orders
UNION ALL
SELECT 7, 'total_items', 'int', count(total_items) FROM delivery_orders
UNION ALL
SELECT 8, 'subtotal', 'int', count(subtotal) FROM delivery_orders
UNION ALL
SELECT 9, 'num_distinct_items', 'int', count(num_distinct_items) FROM delivery_orders
UNION ALL
SELECT 10, 'min_item_price', 'int', count(min_item_price) FROM delivery_orders
UNION ALL
SELECT 11, 'max_item_price', 'int', count(max_item_price) FROM delivery_orders
UNION ALL
SELECT 12, 'total_onshift_dashers', 'double', count(total_onshift_dashers) FROM delivery_orders
UNION ALL
SELECT 13, 'total_busy_dashers', 'double', count(total_busy_dashers) FROM delivery_orders
UNION ALL
SELECT 14, 'total_outstanding_orders', 'double', count(total_outstanding_orders) FROM delivery_orders
UNION ALL
SELECT 15, 'estimated_order_place_duration', 'int', count(estimated_order_place_duration) FROM delivery_orders
UNION ALL
SELECT 16, 'estimated_store_to_consumer_driving_duration', 'double', count(estimated_store_to_consumer_driving_duration) FROM delivery_orders
)
SELECT CAST(position AS INTEGER) AS position, column_name, data_type, non_null,
       (SELECT count(*) FROM delivery_orders) AS total_rows
FROM p ORDER BY position
