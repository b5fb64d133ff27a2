-- How many lines and distinct parts fall in each band of quantity, and at what mean price?
SELECT CASE WHEN l_quantity <= 10 THEN 'few' WHEN l_quantity <= 30 THEN 'some' WHEN l_quantity > 30
           THEN 'many' END AS band,
       count(*) AS lines, count(DISTINCT l_partkey) AS parts, avg(l_extendedprice) AS mean_price
FROM lineitem
GROUP BY ALL
