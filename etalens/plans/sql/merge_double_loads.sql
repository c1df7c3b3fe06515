WITH merged AS (
SELECT count(*) AS copies, min(id) AS id, store_id, created_at, actual_delivery_time, total_items, subtotal, num_distinct_items, min_item_price, max_item_price,
         estimated_order_place_duration,
       first(market_id ORDER BY id) FILTER (market_id IS NOT NULL) AS market_id,
       first(store_primary_category ORDER BY id) FILTER (store_primary_category IS NOT NULL) AS store_primary_category,
       first(order_protocol ORDER BY id) FILTER (order_protocol IS NOT NULL) AS order_protocol,
       first(total_onshift_dashers ORDER BY id) FILTER (total_onshift_dashers IS NOT NULL) AS total_onshift_dashers,
       first(total_busy_dashers ORDER BY id) FILTER (total_busy_dashers IS NOT NULL) AS total_busy_dashers,
       first(total_outstanding_orders ORDER BY id) FILTER (total_outstanding_orders IS NOT NULL) AS total_outstanding_orders,
       first(estimated_store_to_consumer_driving_duration ORDER BY id) FILTER (estimated_store_to_consumer_driving_duration IS NOT NULL) AS estimated_store_to_consumer_driving_duration
FROM warehouse_deliveries
GROUP BY store_id, created_at, actual_delivery_time, total_items, subtotal, num_distinct_items, min_item_price, max_item_price,
         estimated_order_place_duration
), minutes AS (
SELECT *, (epoch_us(actual_delivery_time) - epoch_us(created_at)) / 6e7 AS actual_min,
       (estimated_order_place_duration + coalesce(estimated_store_to_consumer_driving_duration, 0)) / 60 AS estimated_min
FROM merged
)
SELECT m.id, m.market_id, m.store_id, m.store_primary_category, m.order_protocol, m.created_at, m.actual_delivery_time, m.total_items,
       m.subtotal, m.num_distinct_items, m.min_item_price, m.max_item_price, m.total_onshift_dashers, m.total_busy_dashers,
       m.total_outstanding_orders, m.estimated_order_place_duration, m.estimated_store_to_consumer_driving_duration,
       CASE WHEN copies = 1 THEN w.actual_duration_min ELSE actual_min END AS actual_duration_min,
       CASE WHEN copies = 1 THEN w.estimated_total_duration ELSE estimated_min END AS estimated_total_duration,
       CASE WHEN copies = 1 THEN w.eta_error_min ELSE actual_min - estimated_min END AS eta_error_min,
       CASE WHEN copies = 1 THEN w.hour_of_day ELSE hour(m.created_at) END AS hour_of_day,
       CASE WHEN copies = 1 THEN w.day_of_week ELSE dayname(m.created_at) END AS day_of_week,
       CASE WHEN copies = 1 THEN w.is_weekend ELSE isodow(m.created_at) >= 6 END AS is_weekend,
       CASE WHEN copies = 1 THEN w.is_peak_hour ELSE hour(m.created_at) IN (1, 2, 3, 4, 19, 20) END AS is_peak_hour,
       CASE WHEN copies = 1 THEN w.dasher_util_ratio ELSE m.total_busy_dashers / nullif(m.total_onshift_dashers, 0) END AS dasher_util_ratio,
       CASE WHEN copies = 1 THEN w.is_on_time ELSE abs(actual_min - estimated_min) <= 10 END AS is_on_time,
       CASE WHEN copies = 1 THEN w.is_eta_breach ELSE actual_min - estimated_min > 15 END AS is_eta_breach
FROM minutes m JOIN warehouse_deliveries w USING (id)
