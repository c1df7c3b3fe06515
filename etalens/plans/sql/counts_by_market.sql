SELECT market_id, count(*) AS orders
FROM delivery_orders WHERE market_id IS NOT NULL
GROUP BY market_id ORDER BY market_id
