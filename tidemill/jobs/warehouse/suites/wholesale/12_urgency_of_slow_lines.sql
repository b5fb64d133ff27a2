-- Of the lines that shipped in 1998 after over ninety days, how many belonged to pressing orders?
SELECT l_linestatus, count(*) FILTER (WHERE substr(o_orderpriority, 1, 1) IN ('1', '2')) AS pressing,
       count(*) AS slow_lines
FROM lineitem JOIN orders ON o_orderkey = l_orderkey
WHERE l_shipdate >= DATE '1998-01-01' AND l_shipdate < DATE '1999-01-01' AND l_shipdate > o_orderdate + INTERVAL 90 DAY
GROUP BY ALL
