-- How much catalog discount in 2000 went to lines far above their item's usual discount?
WITH lines AS (SELECT * FROM sales JOIN days USING (date_sk) WHERE channel = 'catalog' AND d_year = 2000),
usual AS (SELECT item_sk, avg(ext_discount_amt::DOUBLE) AS mean FROM lines GROUP BY ALL)
SELECT i_manufact_id, sum(ext_discount_amt) AS excess FROM lines JOIN usual USING (item_sk) JOIN items USING (item_sk)
WHERE ext_discount_amt > 1.3 * mean GROUP BY ALL
