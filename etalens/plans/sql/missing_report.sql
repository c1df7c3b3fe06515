WITH t AS (SELECT count(*) AS n FROM delivery_orders),
m AS (
    UNPIVOT (
        SELECT count(*) - count(market_id) AS market_id,
               count(*) - count(created_at) AS created_at,
               count(*) - count(actual_delivery_time) AS actual_delivery_time,
               count(*) - count(store_id) AS store_id,
               count(*) - count(store_primary_category) AS store_primary_category,
               count(*) - count(order_protocol) AS order_protocol,
               count(*) - count(total_items) AS total_items,
               count(*) - count(subtotal) AS subtotal,
               count(*) - count(num_distinct_items) AS num_distinct_items,
               count(*) - count(min_item_price) AS min_item_price,
               count(*) - count(max_item_price) AS max_item_price,
               count(*) - count(total_onshift_dashers) AS total_onshift_dashers,
               count(*) - count(total_busy_dashers) AS total_busy_dashers,
               count(*) - count(total_outstanding_orders) AS total_outstanding_orders,
               count(*) - count(estimated_order_place_duration) AS estimated_order_place_duration,
               count(*) - count(estimated_store_to_consumer_driving_duration)
                   AS estimated_store_to_consumer_driving_duration
        FROM delivery_orders
    ) ON COLUMNS(*) INTO NAME column_name VALUE missing
)
SELECT column_name, CAST(missing AS BIGINT) AS missing, missing * 100.0 / n AS missing_pct
FROM m, t WHERE missing > 0
ORDER BY missing_pct DESC, column_name
