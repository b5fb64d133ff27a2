-- Who are the customers that bought only in stores in the second quarter of 2001?
SELECT ca_state, cd_gender, cd_marital_status, cd_purchase_estimate, count(*) AS customers
FROM shoppers SEMI JOIN (
    SELECT customer_sk FROM sales JOIN days USING (date_sk) WHERE d_year = 2001 AND d_qoy = 2
    GROUP BY ALL HAVING bool_and(channel = 'store')
) loyal USING (customer_sk)
GROUP BY ALL
