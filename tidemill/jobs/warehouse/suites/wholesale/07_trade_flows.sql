-- How much was shipped between Europe and Asia, per direction and year?
WITH places AS (
    SELECT n_nationkey, r_name FROM nation JOIN region ON r_regionkey = n_regionkey WHERE r_name IN ('EUROPE', 'ASIA')
)
SELECT origin.r_name AS from_region, destination.r_name AS to_region, year(l_shipdate) AS ship_year,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem
JOIN supplier ON s_suppkey = l_suppkey
JOIN places origin ON origin.n_nationkey = s_nationkey
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
JOIN places destination ON destination.n_nationkey = c_nationkey
WHERE origin.r_name <> destination.r_name AND l_shipdate >= DATE '1995-01-01' AND l_shipdate < DATE '1997-01-01'
GROUP BY ALL
