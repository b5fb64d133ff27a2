SELECT seq, user_id, product, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS arrival_no
FROM shop_orders
WHERE user_id IS NOT NULL
QUALIFY arrival_no IN (2, 3)
