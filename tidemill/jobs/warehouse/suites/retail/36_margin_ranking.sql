-- How do categories, and the classes within each, rank by their store margin in 2001?
SELECT *, rank() OVER (PARTITION BY depth, if(depth = 0, i_category, NULL) ORDER BY margin NULLS LAST) AS place
FROM (
    SELECT i_category, i_class, grouping(i_category) + grouping(i_class) AS depth,
        sum(net_profit)::DOUBLE / nullif(sum(ext_sales_price), 0) AS margin
    FROM sales JOIN days USING (date_sk) JOIN items USING (item_sk)
    WHERE channel = 'store' AND d_year = 2001 GROUP BY ROLLUP (i_category, i_class) HAVING count(*) > 0
) levels
