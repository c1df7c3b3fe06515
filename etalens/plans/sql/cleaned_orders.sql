-- The cleaned delivery table of the raw export (DuckDB dialect), used as the CTE `cleaned`.
WITH parsed AS (
    SELECT *,
           strptime(created_at, '%Y-%m-%d %H:%M:%S') AS ts_created,
           strptime(actual_delivery_time, '%Y-%m-%d %H:%M:%S') AS ts_delivered
    FROM delivery_orders
), kept AS (
    SELECT *,
           (epoch(ts_delivered) - epoch(ts_created)) / 60.0 AS actual_duration_mins,
           (estimated_order_place_duration + coalesce(estimated_store_to_consumer_driving_duration, 0)) / 60.0
               AS estimated_total_mins
    FROM parsed
    WHERE ts_created IS NOT NULL AND ts_delivered IS NOT NULL
      AND (epoch(ts_delivered) - epoch(ts_created)) / 60.0 BETWEEN 5 AND 120
), fills AS (
    SELECT quantile_cont(total_onshift_dashers, 0.5) AS f_onshift,
           quantile_cont(total_busy_dashers, 0.5) AS f_busy,
           quantile_cont(total_outstanding_orders, 0.5) AS f_outstanding,
           quantile_cont(estimated_store_to_consumer_driving_duration, 0.5) AS f_drive,
           (SELECT market_id FROM kept WHERE market_id IS NOT NULL
            GROUP BY market_id ORDER BY count(*) DESC, market_id LIMIT 1) AS f_market,
           (SELECT order_protocol FROM kept WHERE order_protocol IS NOT NULL
            GROUP BY order_protocol ORDER BY count(*) DESC, order_protocol LIMIT 1) AS f_protocol
    FROM kept
), filled AS (
    SELECT CAST(coalesce(k.market_id, f.f_market) AS INTEGER) AS market_id,
           k.ts_created AS created_at,
           k.ts_delivered AS actual_delivery_time,
           k.store_id,
           CASE WHEN k.store_primary_category IS NULL OR k.store_primary_category = 'NA' THEN 'Unknown'
                ELSE k.store_primary_category END AS store_primary_category,
           CAST(coalesce(k.order_protocol, f.f_protocol) AS INTEGER) AS order_protocol,
           k.total_items, k.subtotal, k.num_distinct_items, k.min_item_price, k.max_item_price,
           coalesce(k.total_onshift_dashers, f.f_onshift) AS total_onshift_dashers,
           coalesce(k.total_busy_dashers, f.f_busy) AS total_busy_dashers,
           coalesce(k.total_outstanding_orders, f.f_outstanding) AS total_outstanding_orders,
           k.estimated_order_place_duration,
           coalesce(k.estimated_store_to_consumer_driving_duration, f.f_drive)
               AS estimated_store_to_consumer_driving_duration,
           k.actual_duration_mins,
           k.estimated_total_mins
    FROM kept k CROSS JOIN fills f
)
SELECT *,
       CAST(hour(created_at) AS INTEGER) AS hour_of_day,
       dayname(created_at) AS day_of_week,
       CAST(month(created_at) AS INTEGER) AS month,
       strftime(created_at, '%b') AS month_name,
       hour(created_at) IN (1, 2, 3, 4, 19, 20) AS is_peak,
       total_busy_dashers / (total_onshift_dashers + 0.001) AS dasher_utilization,
       actual_duration_mins - estimated_total_mins AS eta_error_mins,
       abs(actual_duration_mins - estimated_total_mins) AS abs_error,
       CASE WHEN subtotal > 0 AND subtotal <= 1000 THEN '<$10'
            WHEN subtotal > 1000 AND subtotal <= 2500 THEN '$10-25'
            WHEN subtotal > 2500 AND subtotal <= 5000 THEN '$25-50'
            WHEN subtotal > 5000 AND subtotal <= 10000 THEN '$50-100'
            WHEN subtotal > 10000 AND subtotal <= 999999 THEN '$100+' END AS order_value_band,
       CASE WHEN total_outstanding_orders > -1 AND total_outstanding_orders <= 5 THEN 'Low (1-5)'
            WHEN total_outstanding_orders > 5 AND total_outstanding_orders <= 10 THEN 'Medium (6-10)'
            WHEN total_outstanding_orders > 10 AND total_outstanding_orders <= 20 THEN 'High (11-20)'
            WHEN total_outstanding_orders > 20 AND total_outstanding_orders <= 40 THEN 'Very High (21-40)'
            WHEN total_outstanding_orders > 40 AND total_outstanding_orders <= 9999 THEN 'Critical (40+)'
       END AS order_load_band
FROM filled
