-- What do unreturned catalog orders cost and earn that ship from several warehouses?
SELECT count(*) AS orders, sum(shipping) AS shipping, sum(earned) AS earned
FROM (
    SELECT order_number, sum(ext_ship_cost) AS shipping, sum(net_profit) AS earned
    FROM sales ANTI JOIN refunds USING (channel, order_number)
    WHERE channel = 'catalog' GROUP BY ALL HAVING min(warehouse_sk) < max(warehouse_sk)
) split
