-- Which products come from manufacturers that also make large women's or men's items?
SELECT DISTINCT i_product_name FROM items own
WHERE EXISTS (
    SELECT 1 FROM items WHERE i_manufact = own.i_manufact AND i_category IN ('Women', 'Men') AND i_size LIKE '%large'
)
