-- What was earned on three combinations of brand, size and quantity?
SELECT count(*) AS lines, sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem JOIN part ON p_partkey = l_partkey
WHERE (p_brand = 'Brand#12' AND p_size <= 5 AND l_quantity <= 11)
   OR (p_brand = 'Brand#23' AND p_size <= 10 AND l_quantity BETWEEN 10 AND 20)
   OR (p_brand = 'Brand#4' AND p_size <= 15 AND l_quantity BETWEEN 20 AND 30)
