-- Which suppliers were most often the only slow one among several on a finished order?
WITH orders_held AS (
    SELECT min(slow_supplier) AS culprit
    FROM (
        SELECT o_orderkey, l_suppkey,
               CASE WHEN l_shipdate > o_orderdate + INTERVAL 60 DAY THEN l_suppkey END AS slow_supplier
        FROM lineitem JOIN orders ON o_orderkey = l_orderkey AND o_orderstatus = 'F'
    ) lines
    GROUP BY o_orderkey
    HAVING min(l_suppkey) < max(l_suppkey) AND min(slow_supplier) = max(slow_supplier)
)
SELECT s_suppkey, s_name, count(*) AS orders_held
FROM orders_held JOIN supplier ON s_suppkey = culprit
GROUP BY ALL
ORDER BY 3 DESC, s_suppkey
LIMIT 100
