-- Which suppliers had the highest revenue in the first quarter of 1996?
WITH earned AS (
    SELECT l_suppkey, sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM lineitem
    WHERE l_shipdate >= DATE '1996-01-01' AND l_shipdate < DATE '1996-04-01' AND l_suppkey IS NOT NULL
    GROUP BY ALL
)
SELECT s_suppkey, s_name, revenue
FROM earned JOIN supplier ON s_suppkey = l_suppkey
WHERE revenue > (SELECT max(revenue) - 0.005 FROM earned)
