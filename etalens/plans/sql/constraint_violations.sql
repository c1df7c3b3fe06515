SELECT * FROM (
    SELECT 'id_not_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM built
    UNION ALL SELECT 'id_unique', count(id) - count(DISTINCT id) FROM built
    UNION ALL SELECT 'store_id_not_null', count(*) FILTER (WHERE store_id IS NULL) FROM built
    UNION ALL SELECT 'created_at_not_null', count(*) FILTER (WHERE created_at IS NULL) FROM built
    UNION ALL SELECT 'category_max_100', count(*) FILTER (WHERE length(store_primary_category) > 100) FROM built
    UNION ALL SELECT 'day_of_week_max_15', count(*) FILTER (WHERE length(day_of_week) > 15) FROM built
)
