WITH totals AS (
    SELECT l_suppkey, sum(l_extendedprice * (1 - l_discount)) AS total_revenue
    FROM lineitem
    WHERE l_suppkey IS NOT NULL AND l_shipdate >= DATE '1996-01-01' AND l_shipdate < DATE '1996-04-01'
    GROUP BY l_suppkey
)
SELECT s_suppkey, s_name, total_revenue
FROM supplier JOIN totals ON s_suppkey = l_suppkey
WHERE total_revenue >= (SELECT max(total_revenue) FROM totals) - 0.00001
