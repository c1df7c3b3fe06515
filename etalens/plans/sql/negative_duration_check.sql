SELECT actual_duration_mins < 0 AS is_negative, count(*) AS orders
FROM cleaned GROUP BY 1
