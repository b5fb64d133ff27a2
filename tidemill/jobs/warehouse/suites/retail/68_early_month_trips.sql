-- What do price and tax come to on tickets of a month's first days billed away from the home town?
SELECT c_customer_id, home.ca_city, billed.ca_city AS billed_city, order_number, sum(ext_sales_price) AS paid,
    sum(ext_tax) AS tax
FROM sales JOIN days USING (date_sk) JOIN addresses billed USING (addr_sk) JOIN shoppers home USING (customer_sk)
WHERE channel = 'store' AND d_dom <= 2 AND home.ca_city <> billed.ca_city GROUP BY ALL
