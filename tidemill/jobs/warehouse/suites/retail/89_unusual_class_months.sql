-- In which months of 1999 was a class in a store a tenth off the mean of its category there?
SELECT * FROM (
    SELECT i_category, i_class, store_sk, d_moy, sum(sales_price) AS takings,
        avg(sum(sales_price)::DOUBLE) OVER (PARTITION BY i_category, store_sk) AS mean
    FROM sales JOIN days USING (date_sk) JOIN items USING (item_sk)
    WHERE channel = 'store' AND d_year = 1999 GROUP BY i_category, i_class, store_sk, d_moy
) monthly
WHERE abs(takings - mean) > 0.1 * mean
