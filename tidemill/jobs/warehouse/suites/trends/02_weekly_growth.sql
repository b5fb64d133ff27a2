-- How did each week's orders of 2000 compare with the same week of the year before?
WITH weeks AS (
    SELECT year(o_orderdate) AS order_year, weekofyear(o_orderdate) AS week_no, sum(o_totalprice) AS sales
    FROM orders GROUP BY ALL
)
SELECT later.week_no, later.sales / nullif(earlier.sales, 0) AS growth
FROM weeks later JOIN weeks earlier ON earlier.week_no = later.week_no AND earlier.order_year = later.order_year - 1
WHERE later.order_year = 2000
