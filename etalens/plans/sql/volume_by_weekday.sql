WITH days AS (
    SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                          (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) v(day_index, day_of_week)
), c AS (SELECT day_of_week, count(*) AS orders FROM cleaned GROUP BY day_of_week)
SELECT CAST(d.day_index AS INTEGER) AS day_index, d.day_of_week, c.orders
FROM days d LEFT JOIN c USING (day_of_week) ORDER BY d.day_index
