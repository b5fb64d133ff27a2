-- What has been shipped and billed, per return flag and status?
SELECT l_returnflag, l_linestatus, count(*) AS lines, sum(l_quantity) AS quantity, avg(l_discount) AS mean_discount,
       sum(l_extendedprice * (1 - l_discount)) AS revenue,
       sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS billed
FROM lineitem
WHERE l_shipdate < DATE '1998-09-03'
GROUP BY ALL
