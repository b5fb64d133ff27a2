-- What did each call centre lose on returns by married and widowed customers, per year?
SELECT cc_name, cc_manager, d_year, cd_marital_status, sum(net_loss) AS lost
FROM refunds JOIN days USING (date_sk) JOIN call_centers USING (call_center_sk) JOIN shoppers USING (customer_sk)
WHERE cd_marital_status IN ('M', 'W') GROUP BY ALL
