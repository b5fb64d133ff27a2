-- What did daytime orders bring per warehouse, carrier and month of 2001, also per square foot?
SELECT w_warehouse_name, sm_carrier, d_moy, sum(net_paid) AS paid,
    sum(ext_sales_price::DOUBLE / nullif(w_warehouse_sq_ft, 0)) AS per_square_foot
FROM sales JOIN days USING (date_sk) JOIN times USING (time_sk) JOIN warehouses USING (warehouse_sk)
JOIN ship_modes USING (ship_mode_sk)
WHERE d_year = 2001 AND t_hour BETWEEN 8 AND 16 GROUP BY ALL
