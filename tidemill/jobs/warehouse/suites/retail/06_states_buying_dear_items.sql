-- In which home states were items far above their category's price bought ten times in 2001?
WITH usual AS (SELECT i_category, avg(i_current_price::DOUBLE) AS mean FROM items GROUP BY ALL)
SELECT ca_state, count(*) AS lines
FROM sales JOIN days USING (date_sk) JOIN shoppers USING (customer_sk) JOIN items USING (item_sk)
JOIN usual USING (i_category)
WHERE channel = 'store' AND d_year = 2001 AND i_current_price > 1.2 * mean GROUP BY ALL HAVING count(*) >= 10
