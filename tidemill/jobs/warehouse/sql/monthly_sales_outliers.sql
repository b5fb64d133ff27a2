WITH months AS (
    SELECT p_type, p_brand, date_trunc('month', l_shipdate) AS first_day, sum(l_extendedprice) AS sum_sales
    FROM lineitem JOIN part ON l_partkey = p_partkey
    WHERE p_type IS NOT NULL AND p_brand IS NOT NULL AND l_extendedprice IS NOT NULL
      AND l_shipdate >= DATE '1998-12-01' AND l_shipdate < DATE '2000-02-01'
    GROUP BY ALL
)
SELECT p_type, p_brand, month(first_day)::INT AS month_no, sum_sales,
       avg(sum_sales) FILTER (year(first_day) = 1999) OVER (PARTITION BY p_type, p_brand) AS avg_monthly_sales,
       lag(sum_sales) OVER series AS previous_sales, lead(sum_sales) OVER series AS next_sales
FROM months
WINDOW series AS (PARTITION BY p_type, p_brand ORDER BY first_day)
QUALIFY year(first_day) = 1999 AND previous_sales IS NOT NULL AND next_sales IS NOT NULL
    AND avg_monthly_sales > 0 AND abs(sum_sales - avg_monthly_sales) > 0.1 * avg_monthly_sales
