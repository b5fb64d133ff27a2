-- How do the web orders of families on long pages divide between morning and evening?
SELECT count(*) FILTER (WHERE t_hour < 12) / nullif(count(*) FILTER (WHERE t_hour >= 18), 0) AS ratio
FROM sales JOIN times USING (time_sk) JOIN web_pages USING (web_page_sk) JOIN households USING (hdemo_sk)
WHERE hd_dep_count >= 2 AND wp_char_count >= 2500
