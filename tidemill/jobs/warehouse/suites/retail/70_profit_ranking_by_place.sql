-- How do states, and the counties within each, rank by their stores' profit in 2000?
SELECT *, rank() OVER (PARTITION BY depth, if(depth = 0, s_state, NULL) ORDER BY earned DESC NULLS LAST) AS place
FROM (
    SELECT s_state, s_county, grouping(s_state) + grouping(s_county) AS depth, sum(net_profit) AS earned
    FROM sales JOIN days USING (date_sk) JOIN stores USING (store_sk)
    WHERE d_year = 2000 GROUP BY ROLLUP (s_state, s_county) HAVING count(*) > 0
) levels
