SELECT x, y, CASE WHEN isnan(r) OR isinf(r) THEN NULL ELSE r END AS r FROM (
SELECT 'actual_duration_mins' AS x, 'actual_duration_mins' AS y, corr(actual_duration_mins, actual_duration_mins) AS r FROM cleaned
UNION ALL
SELECT 'actual_duration_mins' AS x, 'estimated_total_mins' AS y, corr(actual_duration_mins, estimated_total_mins) AS r FROM cleaned
UNION ALL
SELECT 'actual_duration_mins' AS x, 'total_items' AS y, corr(actual_duration_mins, total_items) AS r FROM cleaned
UNION ALL
SELECT 'actual_duration_mins' AS x, 'subtotal' AS y, corr(actual_duration_mins, subtotal) AS r FROM cleaned
UNION ALL
SELECT 'actual_duration_mins' AS x, 'total_onshift_dashers' AS y, corr(actual_duration_mins, total_onshift_dashers) AS r FROM cleaned
UNION ALL
SELECT 'actual_duration_mins' AS x, 'total_busy_dashers' AS y, corr(actual_duration_mins, total_busy_dashers) AS r FROM cleaned
UNION ALL
SELECT 'actual_duration_mins' AS x, 'total_outstanding_orders' AS y, corr(actual_duration_mins, total_outstanding_orders) AS r FROM cleaned
UNION ALL
SELECT 'actual_duration_mins' AS x, 'dasher_utilization' AS y, corr(actual_duration_mins, dasher_utilization) AS r FROM cleaned
UNION ALL
SELECT 'actual_duration_mins' AS x, 'abs_error' AS y, corr(actual_duration_mins, abs_error) AS r FROM cleaned
UNION ALL
SELECT 'estimated_total_mins' AS x, 'actual_duration_mins' AS y, corr(estimated_total_mins, actual_duration_mins) AS r FROM cleaned
UNION ALL
SELECT 'estimated_total_mins' AS x, 'estimated_total_mins' AS y, corr(estimated_total_mins, estimated_total_mins) AS r FROM cleaned
UNION ALL
SELECT 'estimated_total_mins' AS x, 'total_items' AS y, corr(estimated_total_mins, total_items) AS r FROM cleaned
UNION ALL
SELECT 'estimated_total_mins' AS x, 'subtotal' AS y, corr(estimated_total_mins, subtotal) AS r FROM cleaned
UNION ALL
SELECT 'estimated_total_mins' AS x, 'total_onshift_dashers' AS y, corr(estimated_total_mins, total_onshift_dashers) AS r FROM cleaned
UNION ALL
SELECT 'estimated_total_mins' AS x, 'total_busy_dashers' AS y, corr(estimated_total_mins, total_busy_dashers) AS r FROM cleaned
UNION ALL
SELECT 'estimated_total_mins' AS x, 'total_outstanding_orders' AS y, corr(estimated_total_mins, total_outstanding_orders) AS r FROM cleaned
UNION ALL
SELECT 'estimated_total_mins' AS x, 'dasher_utilization' AS y, corr(estimated_total_mins, dasher_utilization) AS r FROM cleaned
UNION ALL
SELECT 'estimated_total_mins' AS x, 'abs_error' AS y, corr(estimated_total_mins, abs_error) AS r FROM cleaned
UNION ALL
SELECT 'total_items' AS x, 'actual_duration_mins' AS y, corr(total_items, actual_duration_mins) AS r FROM cleaned
UNION ALL
SELECT 'total_items' AS x, 'estimated_total_mins' AS y, corr(total_items, estimated_total_mins) AS r FROM cleaned
UNION ALL
SELECT 'total_items' AS x, 'total_items' AS y, corr(total_items, total_items) AS r FROM cleaned
UNION ALL
SELECT 'total_items' AS x, 'subtotal' AS y, corr(total_items, subtotal) AS r FROM cleaned
UNION ALL
SELECT 'total_items' AS x, 'total_onshift_dashers' AS y, corr(total_items, total_onshift_dashers) AS r FROM cleaned
UNION ALL
SELECT 'total_items' AS x, 'total_busy_dashers' AS y, corr(total_items, total_busy_dashers) AS r FROM cleaned
UNION ALL
SELECT 'total_items' AS x, 'total_outstanding_orders' AS y, corr(total_items, total_outstanding_orders) AS r FROM cleaned
UNION ALL
SELECT 'total_items' AS x, 'dasher_utilization' AS y, corr(total_items, dasher_utilization) AS r FROM cleaned
UNION ALL
SELECT 'total_items' AS x, 'abs_error' AS y, corr(total_items, abs_error) AS r FROM cleaned
UNION ALL
SELECT 'subtotal' AS x, 'actual_duration_mins' AS y, corr(subtotal, actual_duration_mins) AS r FROM cleaned
UNION ALL
SELECT 'subtotal' AS x, 'estimated_total_mins' AS y, corr(subtotal, estimated_total_mins) AS r FROM cleaned
UNION ALL
SELECT 'subtotal' AS x, 'total_items' AS y, corr(subtotal, total_items) AS r FROM cleaned
UNION ALL
SELECT 'subtotal' AS x, 'subtotal' AS y, corr(subtotal, subtotal) AS r FROM cleaned
UNION ALL
SELECT 'subtotal' AS x, 'total_onshift_dashers' AS y, corr(subtotal, total_onshift_dashers) AS r FROM cleaned
UNION ALL
SELECT 'subtotal' AS x, 'total_busy_dashers' AS y, corr(subtotal, total_busy_dashers) AS r FROM cleaned
UNION ALL
SELECT 'subtotal' AS x, 'total_outstanding_orders' AS y, corr(subtotal, total_outstanding_orders) AS r FROM cleaned
UNION ALL
SELECT 'subtotal' AS x, 'dasher_utilization' AS y, corr(subtotal, dasher_utilization) AS r FROM cleaned
UNION ALL
SELECT 'subtotal' AS x, 'abs_error' AS y, corr(subtotal, abs_error) AS r FROM cleaned
UNION ALL
SELECT 'total_onshift_dashers' AS x, 'actual_duration_mins' AS y, corr(total_onshift_dashers, actual_duration_mins) AS r FROM cleaned
UNION ALL
SELECT 'total_onshift_dashers' AS x, 'estimated_total_mins' AS y, corr(total_onshift_dashers, estimated_total_mins) AS r FROM cleaned
UNION ALL
SELECT 'total_onshift_dashers' AS x, 'total_items' AS y, corr(total_onshift_dashers, total_items) AS r FROM cleaned
UNION ALL
SELECT 'total_onshift_dashers' AS x, 'subtotal' AS y, corr(total_onshift_dashers, subtotal) AS r FROM cleaned
UNION ALL
SELECT 'total_onshift_dashers' AS x, 'total_onshift_dashers' AS y, corr(total_onshift_dashers, total_onshift_dashers) AS r FROM cleaned
UNION ALL
SELECT 'total_onshift_dashers' AS x, 'total_busy_dashers' AS y, corr(total_onshift_dashers, total_busy_dashers) AS r FROM cleaned
UNION ALL
SELECT 'total_onshift_dashers' AS x, 'total_outstanding_orders' AS y, corr(total_onshift_dashers, total_outstanding_orders) AS r FROM cleaned
UNION ALL
SELECT 'total_onshift_dashers' AS x, 'dasher_utilization' AS y, corr(total_onshift_dashers, dasher_utilization) AS r FROM cleaned
UNION ALL
SELECT 'total_onshift_dashers' AS x, 'abs_error' AS y, corr(total_onshift_dashers, abs_error) AS r FROM cleaned
UNION ALL
SELECT 'total_busy_dashers' AS x, 'actual_duration_mins' AS y, corr(total_busy_dashers, actual_duration_mins) AS r FROM cleaned
UNION ALL
SELECT 'total_busy_dashers' AS x, 'estimated_total_mins' AS y, corr(total_busy_dashers, estimated_total_mins) AS r FROM cleaned
UNION ALL
SELECT 'total_busy_dashers' AS x, 'total_items' AS y, corr(total_busy_dashers, total_items) AS r FROM cleaned
UNION ALL
SELECT 'total_busy_dashers' AS x, 'subtotal' AS y, corr(total_busy_dashers, subtotal) AS r FROM cleaned
UNION ALL
SELECT 'total_busy_dashers' AS x, 'total_onshift_dashers' AS y, corr(total_busy_dashers, total_onshift_dashers) AS r FROM cleaned
UNION ALL
SELECT 'total_busy_dashers' AS x, 'total_busy_dashers' AS y, corr(total_busy_dashers, total_busy_dashers) AS r FROM cleaned
UNION ALL
SELECT 'total_busy_dashers' AS x, 'total_outstanding_orders' AS y, corr(total_busy_dashers, total_outstanding_orders) AS r FROM cleaned
UNION ALL
SELECT 'total_busy_dashers' AS x, 'dasher_utilization' AS y, corr(total_busy_dashers, dasher_utilization) AS r FROM cleaned
UNION ALL
SELECT 'total_busy_dashers' AS x, 'abs_error' AS y, corr(total_busy_dashers, abs_error) AS r FROM cleaned
UNION ALL
SELECT 'total_outstanding_orders' AS x, 'actual_duration_mins' AS y, corr(total_outstanding_orders, actual_duration_mins) AS r FROM cleaned
UNION ALL
SELECT 'total_outstanding_orders' AS x, 'estimated_total_mins' AS y, corr(total_outstanding_orders, estimated_total_mins) AS r FROM cleaned
UNION ALL
SELECT 'total_outstanding_orders' AS x, 'total_items' AS y, corr(total_outstanding_orders, total_items) AS r FROM cleaned
UNION ALL
SELECT 'total_outstanding_orders' AS x, 'subtotal' AS y, corr(total_outstanding_orders, subtotal) AS r FROM cleaned
UNION ALL
SELECT 'total_outstanding_orders' AS x, 'total_onshift_dashers' AS y, corr(total_outstanding_orders, total_onshift_dashers) AS r FROM cleaned
UNION ALL
SELECT 'total_outstanding_orders' AS x, 'total_busy_dashers' AS y, corr(total_outstanding_orders, total_busy_dashers) AS r FROM cleaned
UNION ALL
SELECT 'total_outstanding_orders' AS x, 'total_outstanding_orders' AS y, corr(total_outstanding_orders, total_outstanding_orders) AS r FROM cleaned
UNION ALL
SELECT 'total_outstanding_orders' AS x, 'dasher_utilization' AS y, corr(total_outstanding_orders, dasher_utilization) AS r FROM cleaned
UNION ALL
SELECT 'total_outstanding_orders' AS x, 'abs_error' AS y, corr(total_outstanding_orders, abs_error) AS r FROM cleaned
UNION ALL
SELECT 'dasher_utilization' AS x, 'actual_duration_mins' AS y, corr(dasher_utilization, actual_duration_mins) AS r FROM cleaned
UNION ALL
SELECT 'dasher_utilization' AS x, 'estimated_total_mins' AS y, corr(dasher_utilization, estimated_total_mins) AS r FROM cleaned
UNION ALL
SELECT 'dasher_utilization' AS x, 'total_items' AS y, corr(dasher_utilization, total_items) AS r FROM cleaned
UNION ALL
SELECT 'dasher_utilization' AS x, 'subtotal' AS y, corr(dasher_utilization, subtotal) AS r FROM cleaned
UNION ALL
SELECT 'dasher_utilization' AS x, 'total_onshift_dashers' AS y, corr(dasher_utilization, total_onshift_dashers) AS r FROM cleaned
UNION ALL
SELECT 'dasher_utilization' AS x, 'total_busy_dashers' AS y, corr(dasher_utilization, total_busy_dashers) AS r FROM cleaned
UNION ALL
SELECT 'dasher_utilization' AS x, 'total_outstanding_orders' AS y, corr(dasher_utilization, total_outstanding_orders) AS r FROM cleaned
UNION ALL
SELECT 'dasher_utilization' AS x, 'dasher_utilization' AS y, corr(dasher_utilization, dasher_utilization) AS r FROM cleaned
UNION ALL
SELECT 'dasher_utilization' AS x, 'abs_error' AS y, corr(dasher_utilization, abs_error) AS r FROM cleaned
UNION ALL
SELECT 'abs_error' AS x, 'actual_duration_mins' AS y, corr(abs_error, actual_duration_mins) AS r FROM cleaned
UNION ALL
SELECT 'abs_error' AS x, 'estimated_total_mins' AS y, corr(abs_error, estimated_total_mins) AS r FROM cleaned
UNION ALL
SELECT 'abs_error' AS x, 'total_items' AS y, corr(abs_error, total_items) AS r FROM cleaned
UNION ALL
SELECT 'abs_error' AS x, 'subtotal' AS y, corr(abs_error, subtotal) AS r FROM cleaned
UNION ALL
SELECT 'abs_error' AS x, 'total_onshift_dashers' AS y, corr(abs_error, total_onshift_dashers) AS r FROM cleaned
UNION ALL
SELECT 'abs_error' AS x, 'total_busy_dashers' AS y, corr(abs_error, total_busy_dashers) AS r FROM cleaned
UNION ALL
SELECT 'abs_error' AS x, 'total_outstanding_orders' AS y, corr(abs_error, total_outstanding_orders) AS r FROM cleaned
UNION ALL
SELECT 'abs_error' AS x, 'dasher_utilization' AS y, corr(abs_error, dasher_utilization) AS r FROM cleaned
UNION ALL
SELECT 'abs_error' AS x, 'abs_error' AS y, corr(abs_error, abs_error) AS r FROM cleaned
)
