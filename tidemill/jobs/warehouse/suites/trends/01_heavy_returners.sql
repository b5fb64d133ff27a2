-- Which customers returned over three times as much in 2000 as the average returner of their nation?
WITH returned AS (
    SELECT c_custkey, c_nationkey, sum(l_extendedprice) AS amount
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey
    WHERE l_returnflag = 'R' AND l_shipdate >= DATE '2000-01-01' AND l_shipdate < DATE '2001-01-01'
    GROUP BY ALL
)
SELECT c_custkey, amount FROM returned own
WHERE amount > (SELECT 3 * avg(amount) FROM returned WHERE c_nationkey = own.c_nationkey)
