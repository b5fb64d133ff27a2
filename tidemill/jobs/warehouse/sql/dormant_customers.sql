WITH recent AS (SELECT o_custkey FROM orders WHERE o_orderdate >= DATE '2001-01-01')
SELECT c_nationkey, count(*) AS numcust, sum(c_acctbal) AS totacctbal,
       count(*) FILTER (c_custkey NOT IN (FROM recent)) AS certain_count
FROM customer
WHERE c_acctbal > (SELECT avg(c_acctbal) FROM customer WHERE c_acctbal > 0)
  AND NOT EXISTS (FROM recent WHERE o_custkey = c_custkey)
GROUP BY c_nationkey
