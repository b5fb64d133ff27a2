SELECT seq,
       row_number() OVER (PARTITION BY product ORDER BY amount DESC NULLS LAST, seq) AS row_no,
       rank() OVER by_amount AS rank_no,
       dense_rank() OVER by_amount AS dense_rank_no,
       percent_rank() OVER by_amount AS rank_fraction,
       cume_dist() OVER by_amount AS cumulative_share
FROM shop_orders
WINDOW by_amount AS (PARTITION BY product ORDER BY amount DESC NULLS LAST)
