-- Per segment, how many customers with an above-average balance have not ordered since 2000?
SELECT c_mktsegment, count(*) AS customers, sum(c_acctbal) AS balance
FROM customer
WHERE c_acctbal > (SELECT avg(c_acctbal) FROM customer WHERE c_acctbal > 0)
  AND NOT EXISTS (SELECT 1 FROM orders WHERE o_custkey = c_custkey AND o_orderdate >= DATE '2001-01-01')
GROUP BY ALL
