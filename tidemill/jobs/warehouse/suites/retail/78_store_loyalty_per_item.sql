-- Of what a customer bought and kept in 2000, how much came from stores against elsewhere?
SELECT customer_sk, item_sk, sum(quantity) FILTER (WHERE channel = 'store') AS in_store,
    sum(quantity) FILTER (WHERE channel <> 'store') AS elsewhere
FROM sales ANTI JOIN refunds USING (channel, order_number, item_sk) JOIN days USING (date_sk)
WHERE d_year = 2000 AND customer_sk IS NOT NULL GROUP BY ALL HAVING in_store > 0 AND elsewhere > 0
