-- Which suppliers shipped more than half of some blue part's quantity in 1999?
WITH shipped AS (
    SELECT l_partkey, l_suppkey, sum(l_quantity) AS quantity
    FROM lineitem
    WHERE l_shipdate >= DATE '1999-01-01' AND l_shipdate < DATE '2000-01-01'
      AND l_partkey IN (SELECT p_partkey FROM part WHERE p_name LIKE 'blue%')
    GROUP BY ALL
)
SELECT s_suppkey, s_name
FROM supplier
WHERE s_suppkey IN (
    SELECT l_suppkey FROM shipped own
    WHERE 2 * quantity > (SELECT sum(quantity) FROM shipped WHERE l_partkey = own.l_partkey)
)
