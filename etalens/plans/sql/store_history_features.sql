SELECT o.id, o.store_id, o.created_at,
       count(h.id) FILTER (h.actual_delivery_time > o.created_at) AS open_orders,
       count(h.id) FILTER (h.actual_delivery_time <= o.created_at) AS delivered_orders,
       avg(h.actual_duration_mins) FILTER (h.actual_delivery_time <= o.created_at) AS avg_delivery_mins,
       avg(h.eta_error_mins) FILTER (h.actual_delivery_time <= o.created_at) AS avg_eta_error_mins
FROM cleaned_ids o LEFT JOIN cleaned_ids h ON h.store_id = o.store_id AND h.created_at < o.created_at
GROUP BY ALL
