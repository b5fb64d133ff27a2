WITH days AS (
    SELECT dim_sk, date_dim.* FROM retail_dimensions WHERE kind = 'date_dim'
), slow AS (
    SELECT item_sk, quantity, sold.d_week_seq,
        EXISTS (FROM retail_dimensions WHERE kind = 'promotion' AND dim_sk = promo_sk) AS promoted
    FROM retail_lines JOIN days sold ON sold.dim_sk = sold_date_sk JOIN days shipped ON shipped.dim_sk = ship_date_sk
    WHERE channel = 'catalog' AND NOT is_return AND sold.d_year = 1999 AND shipped.d_date - sold.d_date > 5
      AND cdemo_sk IN (SELECT dim_sk FROM retail_dimensions
                       WHERE kind = 'customer_demographics' AND customer_demographics.cd_marital_status = 'D')
      AND hdemo_sk IN (SELECT dim_sk FROM retail_dimensions
                       WHERE kind = 'household_demographics' AND household_demographics.hd_buy_potential = '>10000')
)
SELECT i.item.i_item_desc, w.warehouse.w_warehouse_name, slow.d_week_seq,
    count(*) FILTER (NOT promoted) AS no_promo_count, count(*) FILTER (promoted) AS promo_count, count(*) AS total_count
FROM slow
JOIN retail_inventory ON inv_item_sk = item_sk AND inv_quantity_on_hand < quantity
JOIN days ON days.dim_sk = inv_date_sk AND days.d_week_seq = slow.d_week_seq
JOIN retail_dimensions i ON i.kind = 'item' AND i.dim_sk = item_sk
JOIN retail_dimensions w ON w.kind = 'warehouse' AND w.dim_sk = inv_warehouse_sk
GROUP BY ALL
