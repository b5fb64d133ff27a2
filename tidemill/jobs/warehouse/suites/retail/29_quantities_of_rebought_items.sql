-- How many pieces move where a store purchase is returned and later ordered by catalog?
WITH dated AS (SELECT * FROM sales JOIN days USING (date_sk))
SELECT item_sk, s.store_sk, sum(s.quantity) AS bought, sum(return_quantity) AS returned, sum(c.quantity) AS ordered
FROM dated s JOIN refunds USING (channel, order_number, item_sk, customer_sk)
JOIN (SELECT item_sk, customer_sk, quantity, d_date FROM dated WHERE channel = 'catalog') c USING (item_sk, customer_sk)
WHERE channel = 'store' AND c.d_date > s.d_date GROUP BY ALL
