SELECT sum(l_extendedprice) / 7 AS avg_yearly, count(*) AS line_count
FROM lineitem JOIN part ON l_partkey = p_partkey
WHERE p_brand = 'Brand#23' AND 5 * l_quantity < (SELECT avg(l_quantity) FROM lineitem WHERE l_partkey = p_partkey)
