-- Which ten items earn most per store line, and which ten least?
WITH earnings AS (
    SELECT item_sk, sum(net_profit)::DOUBLE / count(*) AS mean FROM sales
    WHERE channel = 'store' AND net_profit IS NOT NULL GROUP BY ALL
)
SELECT place, best.item_sk AS best_item, worst.item_sk AS worst_item
FROM (SELECT item_sk, row_number() OVER (ORDER BY mean DESC, item_sk) AS place FROM earnings) best
JOIN (SELECT item_sk, row_number() OVER (ORDER BY mean, item_sk) AS place FROM earnings) worst USING (place)
WHERE place <= 10
