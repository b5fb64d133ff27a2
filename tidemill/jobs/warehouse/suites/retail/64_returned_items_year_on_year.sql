-- Which items that pay off by catalog came back to a store no more often than the year before?
WITH paying AS (
    SELECT item_sk FROM sales JOIN refunds USING (channel, order_number, item_sk) WHERE channel = 'catalog'
    GROUP BY ALL HAVING sum(ext_list_price) > 2 * sum(refunded_cash + reversed_charge + store_credit)
), yearly AS (
    SELECT item_sk, store_sk, d_year, count(*) AS lines, sum(list_price) AS listed
    FROM sales SEMI JOIN refunds USING (channel, order_number, item_sk) SEMI JOIN paying USING (item_sk)
    JOIN days USING (date_sk) WHERE channel = 'store' GROUP BY ALL
)
SELECT item_sk, store_sk, b.d_year, a.lines AS lines_before, b.lines, b.listed - a.listed AS price_change
FROM yearly a JOIN yearly b USING (item_sk, store_sk) WHERE b.d_year = a.d_year + 1 AND b.lines <= a.lines
