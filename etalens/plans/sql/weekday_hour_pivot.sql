WITH days AS (
    SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                          (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) v(day_index, day_of_week)
), g AS (
    SELECT day_of_week,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 0) AS h00,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 1) AS h01,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 2) AS h02,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 3) AS h03,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 4) AS h04,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 5) AS h05,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 6) AS h06,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 7) AS h07,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 8) AS h08,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 9) AS h09,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 10) AS h10,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 11) AS h11,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 12) AS h12,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 13) AS h13,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 14) AS h14,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 15) AS h15,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 16) AS h16,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 17) AS h17,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 18) AS h18,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 19) AS h19,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 20) AS h20,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 21) AS h21,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 22) AS h22,
       avg(actual_duration_mins) FILTER (WHERE hour_of_day = 23) AS h23
    FROM cleaned GROUP BY day_of_week
)
SELECT CAST(d.day_index AS INTEGER) AS day_index, d.day_of_week, g.* EXCLUDE (day_of_week)
FROM days d LEFT JOIN g USING (day_of_week) ORDER BY d.day_index
