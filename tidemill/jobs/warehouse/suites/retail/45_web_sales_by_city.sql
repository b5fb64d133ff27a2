-- Where do the web buyers of 2001 live that are in one postal region or bought the dearest items?
SELECT ca_zip, ca_city, sum(sales_price) AS takings
FROM sales JOIN days USING (date_sk) JOIN shoppers USING (customer_sk)
WHERE channel = 'web' AND d_year = 2001
  AND (ca_zip LIKE '8%' OR item_sk IN (SELECT item_sk FROM items WHERE i_current_price > 50))
GROUP BY ALL
