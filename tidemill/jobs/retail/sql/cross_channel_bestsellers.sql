WITH lines AS (
    SELECT channel, i.item.i_brand_id, i.item.i_class_id, i.item.i_category_id,
        (quantity * list_price)::DECIMAL(28, 2) AS value, d.date_dim.d_year = 2001 AND d.date_dim.d_moy = 11 AS in_month
    FROM retail_lines
    JOIN retail_dimensions d ON d.kind = 'date_dim' AND d.dim_sk = sold_date_sk
    LEFT JOIN retail_dimensions i ON i.kind = 'item' AND i.dim_sk = item_sk
    WHERE NOT is_return AND channel IN ('store', 'catalog', 'web') AND d.date_dim.d_year BETWEEN 1999 AND 2001
), everywhere AS (
    SELECT i_brand_id, i_class_id, i_category_id FROM lines GROUP BY ALL HAVING count(DISTINCT channel) = 3
), strong AS (
    SELECT channel, i_brand_id, i_class_id, i_category_id, sum(value) AS sales, count(*) AS line_count
    FROM lines JOIN everywhere USING (i_brand_id, i_class_id, i_category_id)
    WHERE in_month
    GROUP BY ALL
    HAVING sum(value) * (SELECT count(value) FROM lines) > (SELECT sum(value) FROM lines)
)
SELECT bit_count(grouping(channel, i_brand_id, i_class_id, i_category_id))::INT AS hierarchy_level,
    channel, i_brand_id, i_class_id, i_category_id,
    sum(sales)::DECIMAL(28, 2) AS sales, sum(line_count)::BIGINT AS line_count
FROM strong
GROUP BY ROLLUP (channel, i_brand_id, i_class_id, i_category_id)
HAVING count(*) > 0
