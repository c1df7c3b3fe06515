WITH b AS (
    SELECT *, CASE WHEN total_outstanding_orders BETWEEN 0 AND 5 THEN '1-Low'
                   WHEN total_outstanding_orders BETWEEN 6 AND 10 THEN '2-Medium'
                   WHEN total_outstanding_orders BETWEEN 11 AND 20 THEN '3-High'
                   WHEN total_outstanding_orders BETWEEN 21 AND 40 THEN '4-VeryHigh'
                   ELSE '5-Critical' END AS load_band
    FROM cleaned
)
SELECT load_band, count(*) AS orders, round(avg(actual_duration_mins), 1) AS avg_delivery,
       round(avg(abs(eta_error_mins)), 2) AS mae,
       round(avg(CASE WHEN abs(eta_error_mins) <= 10 THEN 100.0 ELSE 0.0 END), 1) AS on_time_pct
FROM b GROUP BY load_band ORDER BY load_band
