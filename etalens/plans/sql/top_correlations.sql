WITH c AS (
    SELECT feature, CASE WHEN isnan(r) OR isinf(r) THEN NULL ELSE r END AS r FROM (
SELECT 'estimated_total_mins' AS feature, corr(actual_duration_mins, estimated_total_mins) AS r FROM cleaned
UNION ALL
SELECT 'total_items' AS feature, corr(actual_duration_mins, total_items) AS r FROM cleaned
UNION ALL
SELECT 'subtotal' AS feature, corr(actual_duration_mins, subtotal) AS r FROM cleaned
UNION ALL
SELECT 'total_onshift_dashers' AS feature, corr(actual_duration_mins, total_onshift_dashers) AS r FROM cleaned
UNION ALL
SELECT 'total_busy_dashers' AS feature, corr(actual_duration_mins, total_busy_dashers) AS r FROM cleaned
UNION ALL
SELECT 'total_outstanding_orders' AS feature, corr(actual_duration_mins, total_outstanding_orders) AS r FROM cleaned
UNION ALL
SELECT 'dasher_utilization' AS feature, corr(actual_duration_mins, dasher_utilization) AS r FROM cleaned
UNION ALL
SELECT 'abs_error' AS feature, corr(actual_duration_mins, abs_error) AS r FROM cleaned
    )
)
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature) AS INTEGER) AS rank, feature, round(r, 3) AS r
FROM c ORDER BY rank
