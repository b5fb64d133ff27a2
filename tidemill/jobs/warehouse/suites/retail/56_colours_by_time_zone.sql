-- What did the items of each colour take in February 2001 in each time zone, in all channels?
SELECT i_color, i_item_id, ca_gmt_offset, sum(ext_sales_price) AS takings
FROM sales JOIN days USING (date_sk) JOIN addresses USING (addr_sk) JOIN items USING (item_sk)
WHERE d_year = 2001 AND d_moy = 2 GROUP BY ALL
