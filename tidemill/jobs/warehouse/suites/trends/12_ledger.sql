-- What was ordered, shipped and returned per year, and over all years?
SELECT entry, entry_year, grouping(entry_year) AS is_total, sum(amount) AS amount
FROM (
    SELECT 'ordered' AS entry, year(o_orderdate) AS entry_year, o_totalprice AS amount FROM orders
    UNION ALL
    SELECT CASE WHEN l_returnflag = 'R' THEN 'returned' ELSE 'kept' END, year(l_shipdate), l_extendedprice FROM lineitem
) entries
GROUP BY GROUPING SETS ((entry, entry_year), (entry))
