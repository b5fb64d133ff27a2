-- Whose shipped quantities varied strongly in two months in a row?
WITH volatile AS (
    SELECT l_suppkey, month(l_shipdate) AS month_no, stddev_samp(l_quantity) / nullif(avg(l_quantity), 0) AS variation
    FROM lineitem
    WHERE l_shipdate >= DATE '2000-01-01' AND l_shipdate < DATE '2001-01-01'
    GROUP BY ALL
)
SELECT earlier.l_suppkey, earlier.month_no, earlier.variation, later.variation AS next_variation
FROM volatile earlier
JOIN volatile later ON later.l_suppkey = earlier.l_suppkey AND later.month_no = earlier.month_no + 1
WHERE least(coalesce(earlier.variation, 0), coalesce(later.variation, 0)) > 0.77
