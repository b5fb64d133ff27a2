-- How do categories, and the classes within each, rank by web payments in 2000?
SELECT *, rank() OVER (PARTITION BY depth, if(depth = 0, i_category, NULL) ORDER BY paid DESC NULLS LAST) AS place
FROM (
    SELECT i_category, i_class, grouping(i_category) + grouping(i_class) AS depth, sum(net_paid) AS paid
    FROM sales JOIN days USING (date_sk) JOIN items USING (item_sk)
    WHERE channel = 'web' AND d_year = 2000 GROUP BY ROLLUP (i_category, i_class) HAVING count(*) > 0
) levels
