-- How did each segment's sales build up over the months of 2000?
SELECT c_mktsegment, month_no, sum(sales) OVER (PARTITION BY c_mktsegment ORDER BY month_no) AS year_to_date,
       sales - lag(sales) OVER (PARTITION BY c_mktsegment ORDER BY month_no) AS monthly_change
FROM (
    SELECT c_mktsegment, month(o_orderdate) AS month_no, sum(o_totalprice) AS sales
    FROM orders JOIN customer ON c_custkey = o_custkey
    WHERE o_orderdate >= DATE '2000-01-01' AND o_orderdate < DATE '2001-01-01'
    GROUP BY ALL
) months
