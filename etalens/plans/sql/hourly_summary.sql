SELECT hour_of_day, count(*) AS orders, round(avg(abs_error), 2) AS mae,
       round(avg(actual_duration_mins), 2) AS avg_delivery
FROM cleaned GROUP BY hour_of_day ORDER BY hour_of_day
