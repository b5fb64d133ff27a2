-- Which share of its type's revenue did each brand have in 1999?
SELECT p_type, p_brand, revenue, 100 * revenue / nullif(sum(revenue) OVER (PARTITION BY p_type), 0) AS percent_of_type
FROM (
    SELECT p_type, p_brand, sum(l_extendedprice) AS revenue
    FROM lineitem JOIN part ON p_partkey = l_partkey
    WHERE l_shipdate >= DATE '1999-01-01' AND l_shipdate < DATE '2000-01-01'
    GROUP BY ALL
) brands
