SELECT record_key AS s_suppkey, supplier.s_name, supplier.s_address
FROM wholesale_records
WHERE kind = 'supplier'
  AND supplier.s_nationkey IN (SELECT n_nationkey FROM nation WHERE n_name = 'NATION_3')
  AND record_key IN (
      SELECT stock.suppkey
      FROM wholesale_records stock
      JOIN wholesale_records p ON p.kind = 'part' AND p.record_key = stock.partkey
      JOIN wholesale_records l ON l.kind = 'lineitem' AND l.partkey = stock.partkey AND l.suppkey = stock.suppkey
      WHERE stock.kind = 'partsupp' AND starts_with(p.part.p_name, 'forest') AND year(l.lineitem.l_shipdate) = 1994
      GROUP BY stock.record_key, stock.suppkey
      HAVING 2 * max(stock.partsupp.ps_availqty)::BIGINT > sum(l.lineitem.l_quantity))
