SELECT w.seq AS web_seq, s.seq AS store_seq, coalesce(w.user_id, s.user_id) AS user_id,
       coalesce(w.product, s.product) AS product
FROM (FROM shop_orders WHERE channel = 'web') w
FULL JOIN (FROM shop_orders WHERE channel = 'store') s
    ON w.user_id = s.user_id AND w.product = s.product AND s.amount >= w.amount
