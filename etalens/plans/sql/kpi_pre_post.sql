WITH r AS (
    SELECT *, row_number() OVER (ORDER BY created_at, id) AS rn, count(*) OVER () AS n FROM warehouse_deliveries
), p AS (
    SELECT *, CASE WHEN rn <= n // 2 THEN 'Pre-Optimization' ELSE 'Post-Optimization' END AS phase FROM r
)
SELECT phase, count(*) AS total_orders,
       round(avg(actual_duration_min), 2) AS avg_actual_min,
       round(avg(abs(eta_error_min)), 2) AS mae,
       round(avg(abs(eta_error_min) / nullif(actual_duration_min, 0) * 100), 2) AS mape_pct,
       round(avg(CASE WHEN is_peak_hour THEN CASE WHEN is_on_time THEN 100.0 ELSE 0.0 END END), 2) AS peak_on_time_pct
FROM p GROUP BY phase ORDER BY phase DESC
