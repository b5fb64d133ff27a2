-- How many of a quarter's orders, per priority, had a line that took over sixty days to ship?
SELECT o_orderpriority, count(*) AS slow_orders
FROM orders
WHERE o_orderdate >= DATE '1997-07-01' AND o_orderdate < DATE '1997-10-01'
  AND EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey AND l_shipdate > o_orderdate + INTERVAL 60 DAY)
GROUP BY ALL
