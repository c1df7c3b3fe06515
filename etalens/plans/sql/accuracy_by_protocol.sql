SELECT order_protocol,
       CASE order_protocol WHEN 1 THEN 'Direct App' WHEN 2 THEN 'Merchant POS' WHEN 3 THEN 'Email/Fax'
            WHEN 4 THEN 'Phone' WHEN 5 THEN 'Tablet' ELSE 'Unknown' END AS protocol_name,
       count(*) AS orders, round(avg(actual_duration_mins), 2) AS avg_delivery_mins,
       round(avg(abs(eta_error_mins)), 2) AS mae
FROM cleaned GROUP BY order_protocol ORDER BY avg_delivery_mins, order_protocol
