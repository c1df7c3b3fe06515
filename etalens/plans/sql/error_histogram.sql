WITH c AS (
    SELECT CASE WHEN eta_error_mins IS NOT NULL THEN greatest(-40, least(60, eta_error_mins)) END AS x, eta_error_mins
    FROM cleaned
), s AS (
    SELECT CASE WHEN max(x) = min(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN max(x) = min(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
           avg(eta_error_mins) AS mean_error, count(*) AS n
    FROM c
), b AS (
    SELECT least(59, CAST(floor((x - lo) * 60 / (hi - lo)) AS INTEGER)) AS bin, count(*) AS orders
    FROM c, s WHERE x IS NOT NULL GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin, s.lo + g.bin * (s.hi - s.lo) / 60 AS bin_lo,
       s.lo + g.bin * (s.hi - s.lo) / 60 + (s.hi - s.lo) / 60 AS bin_hi,
       coalesce(b.orders, 0) AS orders, s.mean_error
FROM s CROSS JOIN range(60) g(bin) LEFT JOIN b ON b.bin = g.bin
WHERE s.n > 0
ORDER BY bin
