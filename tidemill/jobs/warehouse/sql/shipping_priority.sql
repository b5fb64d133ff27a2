SELECT l_orderkey, sum(l_extendedprice * (1 - l_discount)) AS revenue, o_orderdate, o_orderpriority
FROM customer JOIN orders ON c_custkey = o_custkey JOIN lineitem ON l_orderkey = o_orderkey
WHERE c_mktsegment = 'BUILDING' AND o_orderdate < DATE '1995-03-15' AND l_shipdate >= DATE '1995-03-16'
GROUP BY ALL
HAVING revenue IS NOT NULL
ORDER BY revenue DESC, l_orderkey
LIMIT 10
