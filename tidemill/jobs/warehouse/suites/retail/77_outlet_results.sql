-- What did each outlet that sold anything in September 2000 earn after that month's returns?
WITH period AS (SELECT date_sk FROM days WHERE d_year = 2000 AND d_moy = 9),
sold AS (SELECT channel, outlet_sk, sum(net_profit) AS earned FROM sales JOIN period USING (date_sk) GROUP BY ALL),
back AS (SELECT channel, outlet_sk, sum(net_loss) AS lost FROM refunds JOIN period USING (date_sk) GROUP BY ALL)
SELECT channel, outlet_sk, sum(earned - coalesce(lost, 0)) AS netted FROM sold LEFT JOIN back USING (channel, outlet_sk)
GROUP BY ROLLUP (channel, outlet_sk) HAVING count(*) > 0
