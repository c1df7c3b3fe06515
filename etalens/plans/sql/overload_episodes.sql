WITH moments AS (
SELECT market_id, created_at::TIMESTAMP AS moment, count(*) AS orders, max(total_outstanding_orders) AS load
FROM delivery_orders
WHERE market_id IS NOT NULL AND total_outstanding_orders IS NOT NULL AND NOT isnan(total_outstanding_orders)
GROUP BY ALL
), runs AS (
SELECT *, count(*) FILTER (load <= 40) OVER (PARTITION BY market_id ORDER BY moment) AS calm_before
FROM moments
)
SELECT market_id, min(moment) AS started_at, max(moment) AS ended_at, sum(orders)::BIGINT AS orders, max(load) AS peak_outstanding
FROM runs
WHERE load > 40
GROUP BY market_id, calm_before
