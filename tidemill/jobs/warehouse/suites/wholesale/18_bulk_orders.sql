-- Which are the hundred most valuable orders of more than 300 items?
SELECT o_orderkey, c_name, o_orderdate, o_totalprice, items
FROM (SELECT l_orderkey, sum(l_quantity) AS items FROM lineitem GROUP BY ALL HAVING sum(l_quantity) > 300) bulky
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
ORDER BY o_totalprice DESC NULLS LAST, o_orderkey
LIMIT 100
