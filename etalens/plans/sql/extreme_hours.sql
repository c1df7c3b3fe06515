WITH h AS (SELECT hour_of_day, avg(actual_duration_mins) AS m FROM cleaned GROUP BY hour_of_day)
SELECT (SELECT hour_of_day FROM h ORDER BY m DESC, hour_of_day LIMIT 1) AS slowest_hour,
       (SELECT max(m) FROM h) AS slowest_mins,
       (SELECT hour_of_day FROM h ORDER BY m ASC, hour_of_day LIMIT 1) AS fastest_hour,
       (SELECT min(m) FROM h) AS fastest_mins
