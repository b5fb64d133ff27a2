-- Which ten orders of builders had the most revenue outstanding in mid-March 1995?
SELECT o_orderkey, o_orderdate, sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM orders
JOIN customer ON c_custkey = o_custkey AND c_mktsegment = 'BUILDING'
JOIN lineitem ON l_orderkey = o_orderkey AND l_shipdate >= DATE '1995-03-16'
WHERE o_orderdate < DATE '1995-03-15'
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, o_orderkey
LIMIT 10
