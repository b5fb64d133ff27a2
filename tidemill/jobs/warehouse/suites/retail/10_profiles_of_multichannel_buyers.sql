-- Who are the customers that bought both in a store and remotely in early 2002?
SELECT ca_county, cd_gender, cd_education_status, cd_credit_rating, cd_dep_count, count(*) AS customers FROM shoppers
WHERE customer_sk IN (
    SELECT customer_sk FROM sales JOIN days USING (date_sk) WHERE d_year = 2002 AND d_moy <= 4
    GROUP BY ALL HAVING bool_or(channel = 'store') AND bool_or(channel <> 'store')
)
GROUP BY ALL
