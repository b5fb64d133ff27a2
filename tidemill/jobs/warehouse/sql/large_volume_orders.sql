SELECT o_orderkey, c_custkey, c_name, o_orderdate, o_totalprice, sum(l_quantity) AS total_quantity
FROM customer JOIN orders ON c_custkey = o_custkey JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY ALL
HAVING total_quantity > 300
ORDER BY o_totalprice DESC NULLS LAST, o_orderdate NULLS LAST, o_orderkey
LIMIT 100
