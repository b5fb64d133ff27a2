-- What did mid-range discounts on small lines cost in 1995?
SELECT count(*) AS lines, sum(l_extendedprice * l_discount) AS forgone
FROM lineitem
WHERE l_shipdate >= DATE '1995-01-01' AND l_shipdate < DATE '1996-01-01'
  AND l_quantity < 24 AND l_discount BETWEEN 0.05 AND 0.07
