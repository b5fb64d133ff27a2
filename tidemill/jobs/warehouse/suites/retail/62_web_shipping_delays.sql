-- How many weeks did web orders shipped in 2000 wait, by warehouse, kind of shipping and site?
SELECT w_warehouse_name, sm_type, web_name, shipped.d_week_seq - sold.d_week_seq AS weeks_waited, count(*) AS lines
FROM sales JOIN days sold USING (date_sk) JOIN days shipped ON shipped.date_sk = ship_date_sk
JOIN warehouses USING (warehouse_sk) JOIN ship_modes USING (ship_mode_sk) JOIN web_sites USING (web_site_sk)
WHERE shipped.d_year = 2000 GROUP BY ALL
