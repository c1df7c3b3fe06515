WITH b AS (
    SELECT *, CASE WHEN total_outstanding_orders < 5 THEN 1 WHEN total_outstanding_orders < 10 THEN 2
                   WHEN total_outstanding_orders < 20 THEN 3 WHEN total_outstanding_orders < 30 THEN 4 ELSE 5 END AS k
    FROM warehouse_deliveries
)
SELECT CASE k WHEN 1 THEN '0–4   (Low Load)' WHEN 2 THEN '5–9   (Medium)' WHEN 3 THEN '10–19 (High)'
              WHEN 4 THEN '20–29 (Very High)' ELSE '30+   (Overloaded)' END AS load_bucket,
       count(*) AS total_orders, round(avg(actual_duration_min), 2) AS avg_actual_min,
       round(avg(abs(eta_error_min)), 2) AS mae,
       round(avg(CASE WHEN is_eta_breach THEN 100.0 ELSE 0.0 END), 2) AS breach_pct
FROM b GROUP BY k ORDER BY k
