-- Who paid notable sums in a store for items of one colour that were later returned?
WITH regretted AS (
    SELECT customer_sk, store_sk, i_color, sum(net_paid) AS paid
    FROM sales SEMI JOIN refunds USING (channel, order_number, item_sk) JOIN items USING (item_sk)
    WHERE channel = 'store' GROUP BY ALL
)
SELECT c_last_name, s_store_name, i_color, paid
FROM regretted JOIN shoppers USING (customer_sk) JOIN stores USING (store_sk)
WHERE paid > (SELECT 0.05 * avg(paid::DOUBLE) FROM regretted)
