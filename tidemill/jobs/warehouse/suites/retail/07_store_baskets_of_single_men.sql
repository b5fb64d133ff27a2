-- What do single men pay in stores for items not promoted by both e-mail and events?
SELECT i_item_id, avg(quantity) AS pieces, avg(list_price::DOUBLE) AS listed, avg(sales_price::DOUBLE) AS paid
FROM sales JOIN profiles USING (cdemo_sk) JOIN promotions USING (promo_sk) JOIN items USING (item_sk)
WHERE channel = 'store' AND cd_gender = 'M' AND cd_marital_status = 'S' AND 'N' IN (p_channel_email, p_channel_event)
GROUP BY ALL
