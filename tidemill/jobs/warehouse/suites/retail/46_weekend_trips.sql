-- What do coupons and profit come to on weekend tickets billed to a city other than the home town?
SELECT c_customer_id, home.ca_city, billed.ca_city AS billed_city, order_number, sum(coupon_amt) AS coupons,
    sum(net_profit) AS earned
FROM sales JOIN days USING (date_sk) JOIN addresses billed USING (addr_sk) JOIN shoppers home USING (customer_sk)
WHERE channel = 'store' AND d_dow IN (0, 6) AND home.ca_city <> billed.ca_city GROUP BY ALL
