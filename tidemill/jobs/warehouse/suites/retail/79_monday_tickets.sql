-- What do coupons and profit come to on the Monday tickets of large households in large stores?
SELECT customer_sk, s_city, order_number, sum(coupon_amt) AS coupons, sum(net_profit) AS earned
FROM sales JOIN days USING (date_sk) JOIN stores USING (store_sk) JOIN households USING (hdemo_sk)
WHERE d_dow = 1 AND s_number_employees >= 200 AND (hd_dep_count >= 6 OR hd_vehicle_count > 2) GROUP BY ALL
