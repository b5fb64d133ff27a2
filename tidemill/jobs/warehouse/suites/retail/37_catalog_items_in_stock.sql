-- Which dearer catalog items had a moderate stock in February or March 2000?
SELECT i_item_id, i_item_desc, i_current_price FROM items
WHERE i_current_price > 20 AND item_sk IN (SELECT item_sk FROM sales WHERE channel = 'catalog')
  AND item_sk IN (
      SELECT item_sk FROM stock JOIN days USING (date_sk)
      WHERE d_year = 2000 AND d_moy IN (2, 3) AND on_hand BETWEEN 100 AND 500
  )
