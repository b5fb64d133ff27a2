-- What was ordered per nation, per region and in all?
SELECT r_name, n_name, grouping(r_name) + grouping(n_name) AS height, count(*) AS orders,
       avg(o_totalprice) AS mean_price
FROM orders
JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey
JOIN region ON r_regionkey = n_regionkey
GROUP BY ROLLUP (r_name, n_name)
HAVING count(*) > 0
