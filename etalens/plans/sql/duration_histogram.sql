WITH s AS (
    SELECT CASE WHEN max(actual_duration_mins) = min(actual_duration_mins)
                THEN min(actual_duration_mins) - 0.5 ELSE min(actual_duration_mins) END AS lo,
           CASE WHEN max(actual_duration_mins) = min(actual_duration_mins)
                THEN max(actual_duration_mins) + 0.5 ELSE max(actual_duration_mins) END AS hi,
           avg(actual_duration_mins) AS mean_mins,
           quantile_cont(actual_duration_mins, 0.5) AS median_mins,
           count(*) AS n
    FROM cleaned
), b AS (
    SELECT least(59, CAST(floor((actual_duration_mins - lo) * 60 / (hi - lo)) AS INTEGER)) AS bin, count(*) AS orders
    FROM cleaned, s GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin, s.lo + g.bin * (s.hi - s.lo) / 60 AS bin_lo,
       s.lo + g.bin * (s.hi - s.lo) / 60 + (s.hi - s.lo) / 60 AS bin_hi,
       coalesce(b.orders, 0) AS orders, s.mean_mins, s.median_mins
FROM s CROSS JOIN range(60) g(bin) LEFT JOIN b ON b.bin = g.bin
WHERE s.n > 0
ORDER BY bin
