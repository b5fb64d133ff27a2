-- Which car owners buy only a few items on a month's first days?
SELECT c_last_name, c_preferred_cust_flag, order_number, lines
FROM (
    SELECT customer_sk, order_number, count(*) AS lines
    FROM sales JOIN days USING (date_sk) JOIN households USING (hdemo_sk)
    WHERE channel = 'store' AND d_dom <= 2 AND hd_vehicle_count > 0 GROUP BY ALL
) tickets JOIN shoppers USING (customer_sk)
WHERE lines <= 5
