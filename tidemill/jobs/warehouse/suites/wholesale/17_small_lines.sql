-- How much does a brand earn per year from lines of under a fifth of their part's usual quantity?
WITH lines AS (SELECT lineitem.* FROM lineitem JOIN part ON p_partkey = l_partkey WHERE p_brand = 'Brand#23')
SELECT sum(l_extendedprice) / 7 AS yearly_revenue
FROM lines small
WHERE 5 * l_quantity < (SELECT avg(l_quantity) FROM lines WHERE l_partkey = small.l_partkey)
