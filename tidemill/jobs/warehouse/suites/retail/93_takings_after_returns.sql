-- What is left of each customer's returned store lines, by the reason given?
SELECT s.customer_sk, r_reason_desc, sum((quantity - coalesce(return_quantity, 0)) * sales_price) AS remaining
FROM sales s JOIN refunds USING (channel, order_number, item_sk) JOIN reasons USING (reason_sk)
WHERE channel = 'store' GROUP BY ALL
