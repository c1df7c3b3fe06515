SELECT CASE WHEN grouping(market_id, day_of_week, hour_of_day, store_primary_category, order_load_band) = 31 THEN 'total'
            ELSE concat_ws(',', CASE WHEN grouping(market_id) = 0 THEN 'market_id' END,
                                CASE WHEN grouping(day_of_week) = 0 THEN 'day_of_week' END,
                                CASE WHEN grouping(hour_of_day) = 0 THEN 'hour_of_day' END,
                                CASE WHEN grouping(store_primary_category) = 0 THEN 'store_primary_category' END,
                                CASE WHEN grouping(order_load_band) = 0 THEN 'order_load_band' END) END AS level,
       market_id, day_of_week, hour_of_day, store_primary_category, order_load_band,
       count(*) AS orders, avg(actual_duration_mins) AS avg_delivery_mins, avg(abs_error) AS mae,
       100.0 * count(*) FILTER (abs_error <= 10) / count(*) AS on_time_pct,
       100.0 * count(*) FILTER (eta_error_mins > 15) / count(*) AS breach_pct
FROM cleaned
GROUP BY CUBE (market_id, day_of_week, hour_of_day, store_primary_category, order_load_band)
