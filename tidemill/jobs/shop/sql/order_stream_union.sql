SELECT seq, user_id, product, amount
FROM shop_orders
WHERE channel = 'web' AND amount > 2 OR channel = 'store' AND amount < 2
