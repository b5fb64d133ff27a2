-- What did catalog items net, after cash refunds, before and after 11 March 2000?
SELECT w_state, item_sk, d_date >= DATE '2000-03-11' AS is_after, sum(sales_price - coalesce(cash, 0)) AS netted
FROM sales JOIN days USING (date_sk) JOIN warehouses USING (warehouse_sk)
LEFT JOIN (SELECT channel, order_number, item_sk, refunded_cash AS cash FROM refunds) r
    USING (channel, order_number, item_sk)
WHERE channel = 'catalog' AND d_date BETWEEN DATE '2000-02-10' AND DATE '2000-04-10' GROUP BY ALL
