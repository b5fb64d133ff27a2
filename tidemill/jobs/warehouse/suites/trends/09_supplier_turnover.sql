-- How many pairs of part and supplier traded only in 1999, only in 2000, or in both?
WITH pairs AS (
    SELECT DISTINCT l_partkey, l_suppkey, year(l_shipdate) AS ship_year
    FROM lineitem
    WHERE l_partkey + l_suppkey IS NOT NULL
)
SELECT count(*) - count(later.ship_year) AS only_earlier, count(*) - count(earlier.ship_year) AS only_later,
       count(earlier.ship_year + later.ship_year) AS in_both
FROM (SELECT * FROM pairs WHERE ship_year = 1999) earlier
FULL JOIN (SELECT * FROM pairs WHERE ship_year = 2000) later USING (l_partkey, l_suppkey)
