WITH b AS (
    SELECT *, CASE WHEN dasher_util_ratio < 0.25 THEN 1 WHEN dasher_util_ratio < 0.50 THEN 2
                   WHEN dasher_util_ratio < 0.75 THEN 3 WHEN dasher_util_ratio < 1.00 THEN 4 ELSE 5 END AS k
    FROM warehouse_deliveries
)
SELECT CASE k WHEN 1 THEN '0–25%  (Low)' WHEN 2 THEN '25–50% (Moderate)' WHEN 3 THEN '50–75% (High)'
              WHEN 4 THEN '75–100% (Critical)' ELSE '100%+  (Overloaded)' END AS util_bucket,
       count(*) AS total_orders, round(avg(abs(eta_error_min)), 2) AS mae,
       round(avg(CASE WHEN is_eta_breach THEN 100.0 ELSE 0.0 END), 2) AS breach_pct,
       round(avg(actual_duration_min), 2) AS avg_actual_min
FROM b GROUP BY k ORDER BY k
