-- After how many thirty-day periods do each store's purchases come back?
SELECT s.store_sk, least(floor((back.d_week_seq * 7 + back.d_dow - sold.d_week_seq * 7 - sold.d_dow) / 30), 4)::INT
    AS periods, count(*) AS lines
FROM sales s JOIN refunds r USING (channel, order_number, item_sk, customer_sk)
JOIN days sold ON sold.date_sk = s.date_sk JOIN days back ON back.date_sk = r.date_sk
WHERE channel = 'store' GROUP BY ALL
