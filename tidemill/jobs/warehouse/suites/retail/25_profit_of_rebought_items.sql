-- What is earned and lost where a store purchase is returned and ordered by catalog?
SELECT item_sk, s.store_sk, sum(s.net_profit) AS first_sale, sum(net_loss) AS lost, sum(c.net_profit) AS second_sale
FROM sales s JOIN refunds USING (channel, order_number, item_sk, customer_sk)
JOIN (SELECT item_sk, customer_sk, net_profit FROM sales WHERE channel = 'catalog') c USING (item_sk, customer_sk)
WHERE channel = 'store' GROUP BY ALL
