-- What do college graduates pay for each item, by the store's state and overall?
SELECT i_item_id, s_state, grouping(s_state) AS all_states, avg(quantity) AS pieces, avg(sales_price::DOUBLE) AS paid
FROM sales JOIN profiles USING (cdemo_sk) JOIN stores USING (store_sk) JOIN items USING (item_sk)
WHERE cd_education_status = 'College' GROUP BY ROLLUP (i_item_id, s_state) HAVING count(*) > 0
