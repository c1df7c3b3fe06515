SELECT hour_of_day, avg(abs_error) AS mae, hour_of_day IN (1, 2, 3, 4, 19, 20) AS is_peak,
       (SELECT avg(abs_error) FROM cleaned) AS overall_mae
FROM cleaned GROUP BY hour_of_day ORDER BY hour_of_day
