-- Which households with more dependants than cars buy many items around the turn of a month?
SELECT c_last_name, c_first_name, order_number, lines
FROM (
    SELECT customer_sk, order_number, count(*) AS lines
    FROM sales JOIN days USING (date_sk) JOIN households USING (hdemo_sk)
    WHERE channel = 'store' AND d_dom NOT BETWEEN 4 AND 24 AND hd_dep_count > hd_vehicle_count GROUP BY ALL
) tickets JOIN shoppers USING (customer_sk)
WHERE lines >= 8
