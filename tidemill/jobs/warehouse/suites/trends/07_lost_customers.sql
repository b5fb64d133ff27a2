-- How many customers of 1998 came back in neither of the next two years?
SELECT count(o_custkey) AS customers
FROM (
    SELECT o_custkey FROM orders WHERE o_orderdate >= DATE '1998-01-01' AND o_orderdate < DATE '1999-01-01'
    EXCEPT SELECT o_custkey FROM orders WHERE o_orderdate >= DATE '1999-01-01' AND o_orderdate < DATE '2001-01-01'
) lost
