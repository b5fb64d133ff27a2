-- Where do those live who returned well above the average catalog returner of their state?
WITH owed AS (
    SELECT customer_sk, ca_state AS sent_from, sum(return_amt_inc_tax) AS amount
    FROM refunds JOIN addresses USING (addr_sk) WHERE channel = 'catalog' GROUP BY ALL
), usual AS (SELECT sent_from, avg(amount::DOUBLE) AS mean FROM owed GROUP BY ALL)
SELECT c_customer_id, ca_street_name, ca_city, ca_zip, amount
FROM owed JOIN usual USING (sent_from) JOIN shoppers USING (customer_sk) WHERE amount > 1.2 * mean
