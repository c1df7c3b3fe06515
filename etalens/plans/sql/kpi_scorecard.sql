SELECT phase, count(*) AS orders, round(avg(abs(model_error)), 1) AS mae,
       round(avg(abs(model_error) / actual_duration_mins * 100), 1) AS mape,
       round(avg(CASE WHEN abs(model_error) <= 10 THEN 100.0 ELSE 0.0 END), 1) AS on_time_pct,
       round(avg(CASE WHEN model_error > 15 THEN 100.0 ELSE 0.0 END), 1) AS breach_pct,
       round(avg(CASE WHEN is_peak THEN CASE WHEN abs(model_error) <= 10 THEN 100.0 ELSE 0.0 END END), 1)
           AS peak_on_time_pct
FROM scored GROUP BY phase ORDER BY phase DESC
