SELECT count(DISTINCT l_orderkey) AS order_count, count(*) AS line_count, sum(l_extendedprice) AS total_price
FROM lineitem l
WHERE l_shipdate >= DATE '2001-02-01' AND l_shipdate < DATE '2001-04-03'
  AND EXISTS (FROM lineitem o WHERE o.l_orderkey = l.l_orderkey AND o.l_suppkey <> l.l_suppkey)
  AND NOT EXISTS (FROM lineitem o WHERE o.l_orderkey = l.l_orderkey AND o.l_returnflag = 'R')
