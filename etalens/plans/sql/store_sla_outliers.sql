WITH market AS (
    SELECT market_id, avg(CASE WHEN is_eta_breach THEN 1.0 ELSE 0.0 END) AS p
    FROM warehouse_deliveries GROUP BY market_id
), store AS (
    SELECT market_id, store_id, count(*) AS orders,
           sum(CASE WHEN is_eta_breach THEN 1 ELSE 0 END) AS breaches
    FROM warehouse_deliveries WHERE store_id IS NOT NULL GROUP BY market_id, store_id
), graded AS (
    SELECT s.market_id, s.store_id, s.orders, s.breaches, s.breaches / s.orders AS r, m.p,
           (s.breaches / s.orders - m.p) / sqrt(m.p * (1 - m.p) / s.orders) AS z
    FROM store s JOIN market m ON s.market_id IS NOT DISTINCT FROM m.market_id
    WHERE s.orders >= 20 AND m.p > 0 AND m.p < 1
)
SELECT market_id, store_id, orders, breaches, round(r * 100, 2) AS breach_pct,
       round(p * 100, 2) AS market_breach_pct, round((r - p) * 100, 2) AS excess_pct,
       round(z, 2) AS z_score
FROM graded WHERE z >= 3 ORDER BY z DESC, market_id NULLS LAST, store_id
