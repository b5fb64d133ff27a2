-- Which twenty customers returned the most of what they ordered in a quarter?
SELECT c_custkey, c_name, n_name, sum(l_extendedprice * (1 - l_discount)) AS lost_revenue
FROM orders
JOIN lineitem ON l_orderkey = o_orderkey AND l_returnflag = 'R'
JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey
WHERE o_orderdate >= DATE '1996-10-01' AND o_orderdate < DATE '1997-01-01'
GROUP BY ALL
ORDER BY lost_revenue DESC NULLS LAST, c_custkey
LIMIT 20
