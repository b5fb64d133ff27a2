SELECT seq, user_id, product
FROM shop_orders
WHERE channel = 'web'
  AND user_id IN (SELECT user_id FROM shop_orders WHERE channel = 'store' GROUP BY user_id HAVING sum(amount) > 20)
