-- How much do quantities vary where a store purchase is returned and ordered by catalog?
SELECT i_item_id, count(*) AS chains, stddev_samp(s.quantity) / nullif(avg(s.quantity), 0) AS bought,
    stddev_samp(return_quantity) AS returned, stddev_samp(c.quantity) AS ordered
FROM sales s JOIN refunds USING (channel, order_number, item_sk, customer_sk)
JOIN (SELECT item_sk, customer_sk, quantity FROM sales WHERE channel = 'catalog') c USING (item_sk, customer_sk)
JOIN items USING (item_sk)
WHERE channel = 'store' GROUP BY ALL
