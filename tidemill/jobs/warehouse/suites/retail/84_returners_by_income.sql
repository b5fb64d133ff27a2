-- Which customers of middle income have the profile of someone who returned to a store?
SELECT c_customer_id, concat_ws(', ', c_last_name, c_first_name) AS full_name, ca_city
FROM shoppers JOIN income_bands USING (hd_income_band_sk)
WHERE ib_lower_bound >= 30000 AND ib_upper_bound <= 90000
  AND c_current_cdemo_sk IN (SELECT cdemo_sk FROM refunds WHERE channel = 'store')
