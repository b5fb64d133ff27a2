-- Which European supplier has sold each economy part of size 15 at the lowest unit price?
WITH offers AS (
    SELECT p_partkey, s_suppkey, n_name, min(l_extendedprice / l_quantity) AS unit_price
    FROM lineitem
    JOIN part ON p_partkey = l_partkey AND p_size = 15 AND p_type LIKE '%ECONOMY%'
    JOIN supplier ON s_suppkey = l_suppkey
    JOIN nation ON n_nationkey = s_nationkey
    JOIN region ON r_regionkey = n_regionkey AND r_name = 'EUROPE'
    WHERE l_quantity > 0 AND l_extendedprice IS NOT NULL
    GROUP BY ALL
)
SELECT p_partkey, s_suppkey, n_name, unit_price
FROM (SELECT *, rank() OVER (PARTITION BY p_partkey ORDER BY unit_price) AS place FROM offers) ranked
WHERE place = 1
