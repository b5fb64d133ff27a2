-- Which are the three parts of each type that sold the most items?
SELECT p_type, p_partkey, items, place
FROM (
    SELECT p_type, p_partkey, items, rank() OVER (PARTITION BY p_type ORDER BY items DESC NULLS LAST) AS place
    FROM part JOIN (SELECT l_partkey, sum(l_quantity) AS items FROM lineitem GROUP BY ALL) sold ON l_partkey = p_partkey
) ranked
WHERE place <= 3
