SELECT hour_of_day, count(*) AS orders, hour_of_day IN (1, 2, 3, 4, 19, 20) AS is_peak
FROM cleaned GROUP BY hour_of_day ORDER BY hour_of_day
