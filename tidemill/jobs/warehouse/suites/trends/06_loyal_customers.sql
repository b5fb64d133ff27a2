-- How many customers ordered in each of three years in a row?
SELECT count(o_custkey) AS customers
FROM (
    SELECT o_custkey FROM orders WHERE o_orderdate >= DATE '1998-01-01' AND o_orderdate < DATE '1999-01-01'
    INTERSECT SELECT o_custkey FROM orders WHERE o_orderdate >= DATE '1999-01-01' AND o_orderdate < DATE '2000-01-01'
    INTERSECT SELECT o_custkey FROM orders WHERE o_orderdate >= DATE '2000-01-01' AND o_orderdate < DATE '2001-01-01'
) loyal
