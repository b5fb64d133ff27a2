WITH sited AS (
    SELECT *, web_site_sk AS site FROM retail_lines WHERE NOT (is_return AND channel = 'web')
    UNION ALL
    SELECT r.*, s.web_site_sk FROM retail_lines r JOIN retail_lines s USING (channel, order_number, item_sk)
    WHERE r.is_return AND NOT s.is_return AND r.channel = 'web'
), kept AS (
    SELECT sited.*,
        CASE channel WHEN 'store' THEN o.store.s_store_id WHEN 'web' THEN o.web_site.web_site_id
            ELSE o.catalog_page.cp_catalog_page_id END AS outlet_id
    FROM sited
    JOIN retail_dimensions d ON d.kind = 'date_dim' AND d.dim_sk = if(is_return, returned_date_sk, sold_date_sk)
    JOIN retail_dimensions o
      ON (channel, o.kind) IN (('store', 'store'), ('catalog', 'catalog_page'), ('web', 'web_site'))
     AND o.dim_sk = CASE channel WHEN 'store' THEN store_sk WHEN 'catalog' THEN catalog_page_sk ELSE site END
    WHERE d.date_dim.d_date BETWEEN DATE '2000-08-23' AND DATE '2000-09-06'
)
SELECT (grouping(channel) + grouping(outlet_id))::INT AS hierarchy_level, channel, outlet_id,
    coalesce(sum(ext_sales_price) FILTER (NOT is_return), 0)::DECIMAL(28, 2) AS sales,
    coalesce(sum(return_amt) FILTER (is_return), 0)::DECIMAL(28, 2) AS returned,
    coalesce(sum(if(is_return, -net_loss, net_profit)), 0)::DECIMAL(28, 2) AS profit
FROM kept
GROUP BY ROLLUP (channel, outlet_id)
HAVING count(*) > 0
