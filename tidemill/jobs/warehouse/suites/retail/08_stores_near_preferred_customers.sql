-- What do the stores earn that share a postal region with several preferred customers?
SELECT s_store_name, sum(net_profit) AS earned FROM sales JOIN stores USING (store_sk)
WHERE left(s_zip, 1) IN (
    SELECT left(ca_zip, 1) FROM shoppers WHERE c_preferred_cust_flag = 'Y' GROUP BY ALL HAVING count(*) > 1
)
GROUP BY ALL
