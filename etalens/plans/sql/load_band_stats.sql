SELECT CAST(CASE order_load_band WHEN 'Low (1-5)' THEN 1 WHEN 'Medium (6-10)' THEN 2 WHEN 'High (11-20)' THEN 3
            WHEN 'Very High (21-40)' THEN 4 WHEN 'Critical (40+)' THEN 5 END AS INTEGER) AS band_order,
       order_load_band, count(*) AS orders, avg(abs_error) AS mae, avg(actual_duration_mins) AS avg_delivery,
       avg(CASE WHEN abs_error <= 10 THEN 100.0 ELSE 0.0 END) AS on_time,
       (SELECT avg(abs_error) FROM cleaned) AS overall_mae
FROM cleaned WHERE order_load_band IS NOT NULL
GROUP BY order_load_band ORDER BY band_order
