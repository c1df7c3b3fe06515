WITH card AS (
    SELECT phase, round(avg(abs(model_error)), 1) AS mae,
           round(avg(abs(model_error) / actual_duration_mins * 100), 1) AS mape,
           round(avg(CASE WHEN abs(model_error) <= 10 THEN 100.0 ELSE 0.0 END), 1) AS on_time_pct,
           round(avg(CASE WHEN model_error > 15 THEN 100.0 ELSE 0.0 END), 1) AS breach_pct,
           round(avg(CASE WHEN is_peak THEN CASE WHEN abs(model_error) <= 10 THEN 100.0 ELSE 0.0 END END), 1)
               AS peak_on_time_pct
    FROM scored GROUP BY phase
), b AS (SELECT * FROM card WHERE phase = 'Before Optimization'),
   a AS (SELECT * FROM card WHERE phase = 'After Optimization')
SELECT round((1 - a.mae / nullif(b.mae, 0)) * 100, 0) AS mae_reduction_pct,
       round(a.mape - b.mape, 1) AS mape_change,
       round(a.on_time_pct - b.on_time_pct, 1) AS on_time_change,
       round(a.breach_pct - b.breach_pct, 1) AS breach_change,
       round(a.peak_on_time_pct - b.peak_on_time_pct, 1) AS peak_on_time_change
FROM b, a
