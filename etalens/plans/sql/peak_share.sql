SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE hour_of_day IN (11, 12, 13, 18, 19, 20, 21)) AS peak_orders,
       count(*) FILTER (WHERE hour_of_day IN (11, 12, 13, 18, 19, 20, 21)) * 100.0 / nullif(count(*), 0)
           AS peak_share_pct
FROM cleaned
