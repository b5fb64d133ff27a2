-- Which stocks varied widely in two successive months of 2001?
WITH erratic AS (
    SELECT warehouse_sk, item_sk, d_moy, stddev_samp(on_hand) / nullif(avg(on_hand), 0) AS variation
    FROM stock JOIN days USING (date_sk) WHERE d_year = 2001 GROUP BY ALL HAVING variation > 0.7
)
SELECT warehouse_sk, item_sk, a.d_moy, a.variation, b.variation AS next_variation
FROM erratic a JOIN erratic b USING (warehouse_sk, item_sk) WHERE b.d_moy = a.d_moy + 1
