-- Which items took at most a tenth of their store's average item in 2000?
WITH per_item AS (
    SELECT store_sk, item_sk, sum(sales_price) AS takings FROM sales JOIN days USING (date_sk)
    WHERE channel = 'store' AND d_year = 2000 GROUP BY ALL
), usual AS (SELECT store_sk, avg(takings::DOUBLE) AS mean FROM per_item GROUP BY ALL)
SELECT store_sk, i_item_desc, i_current_price, takings
FROM per_item JOIN usual USING (store_sk) JOIN items USING (item_sk) WHERE takings <= 0.1 * mean
