SELECT id, created_at, actual_delivery_time, actual_duration_min, estimated_total_duration,
       eta_error_min, is_on_time, is_eta_breach
FROM warehouse_deliveries ORDER BY id LIMIT 8
