SELECT o_orderkey, century(o_orderdate)::INT AS century_no, quarter(o_orderdate)::INT AS quarter_no,
       week(o_orderdate)::INT AS iso_week,
       dayofyear(o_orderdate)::INT AS day_of_year, (dayofweek(o_orderdate) + 1)::INT AS day_of_week,
       date_trunc('month', o_orderdate)::TIMESTAMP AS month_floor,
       CASE WHEN month_floor = o_orderdate THEN month_floor ELSE month_floor + INTERVAL 1 MONTH END AS month_ceil,
       o_orderdate + INTERVAL 1 MONTH + INTERVAL 2190 MINUTE AS due_at,
       strftime(due_at, '%d.%m.%Y %H:%M:%S') AS due_text
FROM orders
