SELECT CAST(isodow(created_at) AS INTEGER) AS day_index, day_of_week, hour_of_day, count(*) AS orders
FROM cleaned GROUP BY 1, 2, 3 ORDER BY 1, 3
