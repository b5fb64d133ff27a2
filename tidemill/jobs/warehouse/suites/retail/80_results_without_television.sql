-- What did dear items not advertised on television sell, refund and earn in late 2000?
WITH back AS (SELECT channel, order_number, item_sk, return_amt, net_loss FROM refunds)
SELECT channel, outlet_sk, sum(ext_sales_price) AS sold, sum(return_amt) AS refunded,
    sum(net_profit - coalesce(net_loss, 0)) AS earned
FROM sales JOIN days USING (date_sk) JOIN promotions USING (promo_sk) JOIN items USING (item_sk)
LEFT JOIN back USING (channel, order_number, item_sk)
WHERE d_year = 2000 AND d_moy >= 8 AND i_current_price > 50 AND p_channel_tv = 'N'
GROUP BY ROLLUP (channel, outlet_sk) HAVING count(*) > 0
