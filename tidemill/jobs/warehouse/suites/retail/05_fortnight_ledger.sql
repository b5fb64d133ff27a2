-- What did each outlet and channel sell, refund and earn in a fortnight?
WITH ledger AS (
    SELECT channel, outlet_sk, date_sk, ext_sales_price AS sold, 0 AS refunded, net_profit AS earned FROM sales
    UNION ALL SELECT channel, outlet_sk, date_sk, 0, return_amt, -net_loss FROM refunds
)
SELECT channel, outlet_sk, sum(sold) AS sold, sum(refunded) AS refunded, sum(earned) AS earned
FROM ledger JOIN days USING (date_sk)
WHERE d_date BETWEEN DATE '2000-08-23' AND DATE '2000-09-06' GROUP BY ROLLUP (channel, outlet_sk) HAVING count(*) > 0
