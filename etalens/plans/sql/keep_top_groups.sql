WITH top AS (
    SELECT store_primary_category FROM cleaned
    GROUP BY store_primary_category ORDER BY count(*) DESC, store_primary_category LIMIT 12
)
SELECT c.* FROM cleaned c WHERE c.store_primary_category IN (SELECT store_primary_category FROM top)
