SELECT CAST(CASE order_value_band WHEN '<$10' THEN 1 WHEN '$10-25' THEN 2 WHEN '$25-50' THEN 3
            WHEN '$50-100' THEN 4 WHEN '$100+' THEN 5 END AS INTEGER) AS band_order,
       order_value_band, count(*) AS orders, avg(actual_duration_mins) AS avg_delivery,
       avg(abs_error) AS mae,
       avg(CASE WHEN abs_error <= 10 THEN 100.0 ELSE 0.0 END) AS on_time_pct,
       avg(CASE WHEN eta_error_mins > 15 THEN 100.0 ELSE 0.0 END) AS breach_pct,
       avg(subtotal) / 100.0 AS avg_order_value
FROM cleaned WHERE order_value_band IS NOT NULL
GROUP BY order_value_band ORDER BY band_order
