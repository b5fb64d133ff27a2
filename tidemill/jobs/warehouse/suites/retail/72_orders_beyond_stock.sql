-- How often did catalog lines exceed a warehouse's stock of that week, with and without promotion?
SELECT item_sk, held.warehouse_sk, d_week_seq, count(promo_sk) AS promoted, count(*) AS lines
FROM sales JOIN days USING (date_sk)
JOIN (SELECT item_sk, warehouse_sk, on_hand, d_week_seq FROM stock JOIN days USING (date_sk)) held
    USING (item_sk, d_week_seq)
WHERE channel = 'catalog' AND on_hand < quantity GROUP BY ALL
