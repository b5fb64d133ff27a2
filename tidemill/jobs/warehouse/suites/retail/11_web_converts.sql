-- Whose spending grew faster on the web than in stores from one year to the next?
WITH yearly AS (
    SELECT customer_sk, d_year, sum(ext_list_price - ext_discount_amt) FILTER (WHERE channel = 'web') AS online,
        sum(ext_list_price - ext_discount_amt) FILTER (WHERE channel = 'store') AS in_store
    FROM sales JOIN days USING (date_sk) GROUP BY ALL
)
SELECT c_customer_id, c_preferred_cust_flag, b.d_year
FROM yearly a JOIN yearly b USING (customer_sk) JOIN shoppers USING (customer_sk)
WHERE b.d_year = a.d_year + 1 AND a.online > 0 AND a.in_store > 0 AND b.online * a.in_store > b.in_store * a.online
