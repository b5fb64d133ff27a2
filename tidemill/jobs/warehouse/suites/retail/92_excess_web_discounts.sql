-- How much web discount in 2000 went to lines far above their item's usual discount?
WITH lines AS (SELECT * FROM sales JOIN days USING (date_sk) WHERE channel = 'web' AND d_year = 2000)
SELECT sum(ext_discount_amt) AS excess FROM lines own
WHERE ext_discount_amt > (SELECT 1.3 * avg(ext_discount_amt::DOUBLE) FROM lines WHERE item_sk = own.item_sk)
