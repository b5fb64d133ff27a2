WITH nodes AS (
    SELECT (grouping(p_type) + grouping(p_brand))::INT AS hierarchy_level, p_type, p_brand,
           sum(l_extendedprice * (1 - l_discount)) / sum(l_extendedprice) AS margin
    FROM lineitem JOIN part ON l_partkey = p_partkey
    WHERE year(l_shipdate) = 2001 AND l_extendedprice > 0 AND l_discount IS NOT NULL
    GROUP BY ROLLUP (p_type, p_brand)
    HAVING count(*) > 0
)
SELECT *, (rank() OVER siblings)::INT AS rank_in_parent
FROM nodes
WINDOW siblings AS (PARTITION BY hierarchy_level,
    CASE WHEN hierarchy_level = 0 THEN p_type END ORDER BY round(margin, 9))
