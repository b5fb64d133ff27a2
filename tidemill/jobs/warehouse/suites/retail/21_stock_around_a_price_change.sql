-- Whose stock stayed within half of its level across the price change of 11 March 2000?
SELECT w_warehouse_name, item_sk, sum(on_hand) FILTER (WHERE d_date < DATE '2000-03-11') AS earlier,
    sum(on_hand) FILTER (WHERE d_date >= DATE '2000-03-11') AS later
FROM stock JOIN days USING (date_sk) JOIN warehouses USING (warehouse_sk)
WHERE d_date BETWEEN DATE '2000-02-10' AND DATE '2000-04-10'
GROUP BY ALL HAVING 3 * later >= 2 * earlier AND 2 * later <= 3 * earlier
