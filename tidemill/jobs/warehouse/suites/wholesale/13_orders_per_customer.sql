-- How many customers have each number of open orders, including none?
SELECT coalesce(open_orders, 0) AS open_orders, count(*) AS customers
FROM customer
LEFT JOIN (
    SELECT o_custkey, count(*) AS open_orders FROM orders WHERE o_orderstatus = 'O' GROUP BY ALL
) placed ON o_custkey = c_custkey
GROUP BY 1
