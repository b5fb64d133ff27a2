-- Which share of America's purchases of economy parts came from American suppliers, per year?
SELECT year(o_orderdate) AS order_year,
       sum(CASE WHEN origin.n_regionkey = r_regionkey THEN l_extendedprice ELSE 0 END) / nullif(sum(l_extendedprice),
           0) AS home_share
FROM lineitem
JOIN part ON p_partkey = l_partkey AND p_type LIKE '%ECONOMY%'
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
JOIN nation destination ON destination.n_nationkey = c_nationkey
JOIN region ON r_regionkey = destination.n_regionkey AND r_name = 'AMERICA'
JOIN supplier ON s_suppkey = l_suppkey
JOIN nation origin ON origin.n_nationkey = s_nationkey
GROUP BY ALL
