-- Which postal codes ordered dear catalog items in the second quarter of 2001?
SELECT ca_zip, sum(sales_price) AS takings FROM sales JOIN days USING (date_sk) JOIN shoppers USING (customer_sk)
WHERE channel = 'catalog' AND d_year = 2001 AND d_qoy = 2 AND sales_price > 20 GROUP BY ALL
