WITH sides AS (
    SELECT user_id, date_trunc('hour', ts) AS hour_start,
           coalesce(list(product) FILTER (channel = 'web'), []) AS web,
           coalesce(list(product) FILTER (channel = 'store'), []) AS store
    FROM shop_orders
    WHERE channel IN ('web', 'store') AND user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, hour_start, len(web) AS web_count, len(store) AS store_count,
       len(list_intersect(list_distinct(web), list_distinct(store))) AS shared_products,
       len(list_distinct(web)) - shared_products AS web_only_products
FROM sides
