SELECT 'market_id' AS column_name, count(market_id) AS count, round(avg(market_id), 2) AS mean,
       round(stddev_samp(market_id), 2) AS std, round(min(market_id), 2)::DOUBLE AS min,
       round(quantile_cont(market_id, 0.25), 2) AS p25, round(quantile_cont(market_id, 0.5), 2) AS p50,
       round(quantile_cont(market_id, 0.75), 2) AS p75, round(max(market_id), 2)::DOUBLE AS max
FROM delivery_orders
UNION ALL
SELECT 'store_id' AS column_name, count(store_id) AS count, round(avg(store_id), 2) AS mean,
       round(stddev_samp(store_id), 2) AS std, round(min(store_id), 2)::DOUBLE AS min,
       round(quantile_cont(store_id, 0.25), 2) AS p25, round(quantile_cont(store_id, 0.5), 2) AS p50,
       round(quantile_cont(store_id, 0.75), 2) AS p75, round(max(store_id), 2)::DOUBLE AS max
FROM delivery_orders
UNION ALL
SELECT 'order_protocol' AS column_name, count(order_protocol) AS count, round(avg(order_protocol), 2) AS mean,
       round(stddev_samp(order_protocol), 2) AS std, round(min(order_protocol), 2)::DOUBLE AS min,
       round(quantile_cont(order_protocol, 0.25), 2) AS p25, round(quantile_cont(order_protocol, 0.5), 2) AS p50,
       round(quantile_cont(order_protocol, 0.75), 2) AS p75, round(max(order_protocol), 2)::DOUBLE AS max
FROM delivery_orders
UNION ALL
SELECT 'total_items' AS column_name, count(total_items) AS count, round(avg(total_items), 2) AS mean,
       round(stddev_samp(total_items), 2) AS std, round(min(total_items), 2)::DOUBLE AS min,
       round(quantile_cont(total_items, 0.25), 2) AS p25, round(quantile_cont(total_items, 0.5), 2) AS p50,
       round(quantile_cont(total_items, 0.75), 2) AS p75, round(max(total_items), 2)::DOUBLE AS max
FROM delivery_orders
UNION ALL
SELECT 'subtotal' AS column_name, count(subtotal) AS count, round(avg(subtotal), 2) AS mean,
       round(stddev_samp(subtotal), 2) AS std, round(min(subtotal), 2)::DOUBLE AS min,
       round(quantile_cont(subtotal, 0.25), 2) AS p25, round(quantile_cont(subtotal, 0.5), 2) AS p50,
       round(quantile_cont(subtotal, 0.75), 2) AS p75, round(max(subtotal), 2)::DOUBLE AS max
FROM delivery_orders
UNION ALL
SELECT 'num_distinct_items' AS column_name, count(num_distinct_items) AS count, round(avg(num_distinct_items), 2) AS mean,
       round(stddev_samp(num_distinct_items), 2) AS std, round(min(num_distinct_items), 2)::DOUBLE AS min,
       round(quantile_cont(num_distinct_items, 0.25), 2) AS p25, round(quantile_cont(num_distinct_items, 0.5), 2) AS p50,
       round(quantile_cont(num_distinct_items, 0.75), 2) AS p75, round(max(num_distinct_items), 2)::DOUBLE AS max
FROM delivery_orders
UNION ALL
SELECT 'min_item_price' AS column_name, count(min_item_price) AS count, round(avg(min_item_price), 2) AS mean,
       round(stddev_samp(min_item_price), 2) AS std, round(min(min_item_price), 2)::DOUBLE AS min,
       round(quantile_cont(min_item_price, 0.25), 2) AS p25, round(quantile_cont(min_item_price, 0.5), 2) AS p50,
       round(quantile_cont(min_item_price, 0.75), 2) AS p75, round(max(min_item_price), 2)::DOUBLE AS max
FROM delivery_orders
UNION ALL
SELECT 'max_item_price' AS column_name, count(max_item_price) AS count, round(avg(max_item_price), 2) AS mean,
       round(stddev_samp(max_item_price), 2) AS std, round(min(max_item_price), 2)::DOUBLE AS min,
       round(quantile_cont(max_item_price, 0.25), 2) AS p25, round(quantile_cont(max_item_price, 0.5), 2) AS p50,
       round(quantile_cont(max_item_price, 0.75), 2) AS p75, round(max(max_item_price), 2)::DOUBLE AS max
FROM delivery_orders
UNION ALL
SELECT 'total_onshift_dashers' AS column_name, count(total_onshift_dashers) AS count, round(avg(total_onshift_dashers), 2) AS mean,
       round(stddev_samp(total_onshift_dashers), 2) AS std, round(min(total_onshift_dashers), 2)::DOUBLE AS min,
       round(quantile_cont(total_onshift_dashers, 0.25), 2) AS p25, round(quantile_cont(total_onshift_dashers, 0.5), 2) AS p50,
       round(quantile_cont(total_onshift_dashers, 0.75), 2) AS p75, round(max(total_onshift_dashers), 2)::DOUBLE AS max
FROM delivery_orders
UNION ALL
SELECT 'total_busy_dashers' AS column_name, count(total_busy_dashers) AS count, round(avg(total_busy_dashers), 2) AS mean,
       round(stddev_samp(total_busy_dashers), 2) AS std, round(min(total_busy_dashers), 2)::DOUBLE AS min,
       round(quantile_cont(total_busy_dashers, 0.25), 2) AS p25, round(quantile_cont(total_busy_dashers, 0.5), 2) AS p50,
       round(quantile_cont(total_busy_dashers, 0.75), 2) AS p75, round(max(total_busy_dashers), 2)::DOUBLE AS max
FROM delivery_orders
UNION ALL
SELECT 'total_outstanding_orders' AS column_name, count(total_outstanding_orders) AS count, round(avg(total_outstanding_orders), 2) AS mean,
       round(stddev_samp(total_outstanding_orders), 2) AS std, round(min(total_outstanding_orders), 2)::DOUBLE AS min,
       round(quantile_cont(total_outstanding_orders, 0.25), 2) AS p25, round(quantile_cont(total_outstanding_orders, 0.5), 2) AS p50,
       round(quantile_cont(total_outstanding_orders, 0.75), 2) AS p75, round(max(total_outstanding_orders), 2)::DOUBLE AS max
FROM delivery_orders
UNION ALL
SELECT 'estimated_order_place_duration' AS column_name, count(estimated_order_place_duration) AS count, round(avg(estimated_order_place_duration), 2) AS mean,
       round(stddev_samp(estimated_order_place_duration), 2) AS std, round(min(estimated_order_place_duration), 2)::DOUBLE AS min,
       round(quantile_cont(estimated_order_place_duration, 0.25), 2) AS p25, round(quantile_cont(estimated_order_place_duration, 0.5), 2) AS p50,
       round(quantile_cont(estimated_order_place_duration, 0.75), 2) AS p75, round(max(estimated_order_place_duration), 2)::DOUBLE AS max
FROM delivery_orders
UNION ALL
SELECT 'estimated_store_to_consumer_driving_duration' AS column_name, count(estimated_store_to_consumer_driving_duration) AS count, round(avg(estimated_store_to_consumer_driving_duration), 2) AS mean,
       round(stddev_samp(estimated_store_to_consumer_driving_duration), 2) AS std, round(min(estimated_store_to_consumer_driving_duration), 2)::DOUBLE AS min,
       round(quantile_cont(estimated_store_to_consumer_driving_duration, 0.25), 2) AS p25, round(quantile_cont(estimated_store_to_consumer_driving_duration, 0.5), 2) AS p50,
       round(quantile_cont(estimated_store_to_consumer_driving_duration, 0.75), 2) AS p75, round(max(estimated_store_to_consumer_driving_duration), 2)::DOUBLE AS max
FROM delivery_orders
