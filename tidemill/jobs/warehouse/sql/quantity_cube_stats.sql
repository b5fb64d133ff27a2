SELECT CASE grouping(l_returnflag, l_linestatus, ship_year)
           WHEN 1 THEN 'flag_status' WHEN 3 THEN 'flag' WHEN 5 THEN 'status' WHEN 6 THEN 'year'
               ELSE 'total' END AS grouping_name,
       l_returnflag, l_linestatus, ship_year, count(*) AS line_count, avg(l_quantity) AS mean_quantity,
       stddev_samp(l_quantity) AS sample_deviation, var_pop(l_quantity) AS population_variance
FROM (SELECT *, year(l_shipdate)::INT AS ship_year FROM lineitem)
GROUP BY GROUPING SETS ((l_returnflag, l_linestatus), (l_returnflag), (l_linestatus), (ship_year), ())
HAVING count(*) > 0
