SELECT year(l_shipdate)::INT AS ship_year,
       CASE WHEN l_quantity IS NULL THEN NULL WHEN l_quantity < 10 THEN 'small' WHEN l_quantity < 30 THEN 'medium'
           ELSE 'large' END AS size_class,
       count(*) AS line_count, sum(l_extendedprice * (1 - l_discount)) AS net_total
FROM lineitem
GROUP BY ALL
