WITH orders AS (
SELECT market_id, total_outstanding_orders AS load,
       abs((epoch(actual_delivery_time::TIMESTAMP) - epoch(created_at::TIMESTAMP)) / 60
           - (estimated_order_place_duration + coalesce(estimated_store_to_consumer_driving_duration, 0)) / 60) <= 10 AS on_time
FROM delivery_orders
WHERE (epoch(actual_delivery_time::TIMESTAMP) - epoch(created_at::TIMESTAMP)) / 60 BETWEEN 5 AND 120
  AND market_id IS NOT NULL AND total_outstanding_orders IS NOT NULL AND estimated_order_place_duration IS NOT NULL
), splits AS (
SELECT o.market_id, t.load AS threshold, count(*) FILTER (o.load <= t.load) AS low, count(*) FILTER (o.load > t.load) AS high,
       count(*) FILTER (on_time AND o.load <= t.load) AS low_ok, count(*) FILTER (on_time AND o.load > t.load) AS high_ok
FROM orders o JOIN (SELECT DISTINCT market_id, load FROM orders) t USING (market_id)
GROUP BY ALL
), shares AS (
SELECT *, (low_ok + high_ok) / (low + high) AS p FROM splits
), tested AS (
SELECT *, CASE WHEN high > 0 AND p > 0 AND p < 1 THEN (low_ok / low - high_ok / high) / sqrt(p * (1 - p) * (1 / low + 1 / high)) END AS z
FROM shares
), ranked AS (
SELECT *, max(z) OVER (PARTITION BY market_id) AS best FROM tested
), chosen AS (
SELECT * FROM ranked WHERE z > 0 AND z >= best * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY threshold) = 1
)
SELECT m.market_id, threshold, low, high, 100 * low_ok / low, 100 * high_ok / high, z
FROM (SELECT DISTINCT market_id FROM orders) m LEFT JOIN chosen USING (market_id)
