SELECT sum(l_extendedprice * l_discount) AS revenue, count(*) AS line_count
FROM lineitem
WHERE year(l_shipdate) = 1995 AND l_discount BETWEEN 0.05 AND 0.07 AND l_quantity < 24
