SELECT store_primary_category, count(*) AS orders
FROM delivery_orders WHERE store_primary_category IS NOT NULL
GROUP BY store_primary_category
ORDER BY orders DESC, store_primary_category
LIMIT 12
