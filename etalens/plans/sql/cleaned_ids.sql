-- Cleaned rows with their chronological id and position, used as the CTE `cleaned_ids`.
WITH ids AS (
    SELECT row_number() OVER (
               ORDER BY created_at, market_id NULLS FIRST, actual_delivery_time NULLS FIRST,
                        store_id NULLS FIRST, store_primary_category NULLS FIRST, order_protocol NULLS FIRST,
                        total_items NULLS FIRST, subtotal NULLS FIRST, num_distinct_items NULLS FIRST,
                        min_item_price NULLS FIRST, max_item_price NULLS FIRST, total_onshift_dashers NULLS FIRST,
                        total_busy_dashers NULLS FIRST, total_outstanding_orders NULLS FIRST,
                        estimated_order_place_duration NULLS FIRST,
                        estimated_store_to_consumer_driving_duration NULLS FIRST) AS id,
           *
    FROM cleaned
)
SELECT *, row_number() OVER (ORDER BY created_at, id) AS rn, count(*) OVER () AS n FROM ids
