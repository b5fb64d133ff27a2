-- How far above their retail price were red parts sold, per supplying nation and year?
SELECT n_name, year(o_orderdate) AS order_year,
       sum(l_extendedprice * (1 - l_discount) - p_retailprice * l_quantity) AS premium
FROM lineitem
JOIN part ON p_partkey = l_partkey AND p_name LIKE '%red%'
JOIN supplier ON s_suppkey = l_suppkey
JOIN nation ON n_nationkey = s_nationkey
JOIN orders ON o_orderkey = l_orderkey
GROUP BY ALL
