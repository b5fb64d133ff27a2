WITH web AS (SELECT user_id, product FROM shop_orders WHERE channel = 'web'),
     store AS (SELECT user_id, product FROM shop_orders WHERE channel = 'store')
SELECT set_operation, user_id, product, count(*) AS copies
FROM (
    SELECT 'union_all' AS set_operation, * FROM (FROM web UNION ALL FROM store)
    UNION ALL SELECT 'union', * FROM (FROM web UNION FROM store)
    UNION ALL SELECT 'intersect_all', * FROM (FROM web INTERSECT ALL FROM store)
    UNION ALL SELECT 'intersect', * FROM (FROM web INTERSECT FROM store)
    UNION ALL SELECT 'except_all', * FROM (FROM web EXCEPT ALL FROM store)
    UNION ALL SELECT 'except', * FROM (FROM web EXCEPT FROM store)
)
GROUP BY ALL
