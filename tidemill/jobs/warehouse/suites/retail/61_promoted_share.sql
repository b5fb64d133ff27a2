-- What share of each category's store takings in 1998 was promoted by mail, e-mail or television?
SELECT i_category, sum(ext_sales_price) FILTER (WHERE 'Y' IN (p_channel_dmail, p_channel_email, p_channel_tv))
    / nullif(sum(ext_sales_price), 0)::DOUBLE AS promoted
FROM sales JOIN days USING (date_sk) JOIN items USING (item_sk) LEFT JOIN promotions USING (promo_sk)
WHERE channel = 'store' AND d_year = 1998 GROUP BY ALL
