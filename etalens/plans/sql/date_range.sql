SELECT min(strptime(created_at, '%Y-%m-%d %H:%M:%S')) AS first_order,
       max(strptime(created_at, '%Y-%m-%d %H:%M:%S')) AS last_order
FROM delivery_orders
