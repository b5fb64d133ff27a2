-- Which hundred combinations of class, brand, month and store lead each category in 2000?
SELECT * FROM (
    SELECT *, rank() OVER (PARTITION BY i_category ORDER BY takings DESC) AS place
    FROM (
        SELECT i_category, i_class, i_brand, d_moy, store_sk, sum(sales_price * quantity) AS takings
        FROM sales JOIN days USING (date_sk) JOIN items USING (item_sk) WHERE channel = 'store' AND d_year = 2000
        GROUP BY ROLLUP (i_category, i_class, i_brand, d_moy, store_sk)
    ) cells
    WHERE takings IS NOT NULL
) ranked
WHERE place <= 100
