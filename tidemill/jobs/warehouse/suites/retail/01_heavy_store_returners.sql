-- Which customers returned well above the average returner of a store in 2000?
WITH owed AS (
    SELECT customer_sk, store_sk, sum(return_amt) AS amount FROM refunds JOIN days USING (date_sk)
    WHERE channel = 'store' AND d_year = 2000 GROUP BY ALL
), usual AS (SELECT store_sk, avg(amount::DOUBLE) AS mean FROM owed GROUP BY ALL)
SELECT c_customer_id, store_sk, amount FROM owed JOIN usual USING (store_sk) JOIN shoppers USING (customer_sk)
WHERE amount > 1.2 * mean
