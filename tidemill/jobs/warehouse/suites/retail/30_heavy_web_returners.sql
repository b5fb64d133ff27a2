-- Which customers returned well above the average web returner of their state?
WITH owed AS (
    SELECT customer_sk, ca_state AS sent_from, sum(return_amt) AS amount FROM refunds JOIN addresses USING (addr_sk)
    WHERE channel = 'web' GROUP BY ALL
), usual AS (SELECT sent_from, avg(amount::DOUBLE) AS mean FROM owed GROUP BY ALL)
SELECT c_customer_id, c_email_address, amount FROM owed JOIN usual USING (sent_from) JOIN shoppers USING (customer_sk)
WHERE amount > 1.2 * mean
