-- How many dependants have those who bought both in a store and remotely in 2002?
SELECT ca_state, cd_gender, cd_marital_status, count(*) AS customers, avg(cd_dep_count) AS dependants,
    max(cd_dep_employed_count) AS most_employed, min(cd_dep_college_count) AS fewest_students
FROM shoppers SEMI JOIN (
    SELECT customer_sk FROM sales JOIN days USING (date_sk) WHERE d_year = 2002
    GROUP BY ALL HAVING bool_or(channel = 'store') AND bool_or(channel <> 'store')
) both_ways USING (customer_sk)
GROUP BY ALL
