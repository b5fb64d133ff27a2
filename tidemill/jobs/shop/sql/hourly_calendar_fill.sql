WITH dated AS (SELECT *, date_trunc('hour', ts) AS hour_start FROM shop_orders WHERE ts IS NOT NULL),
     hours AS (
         SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM dated
     ),
     series AS (SELECT DISTINCT unnest(['web', 'store']) AS channel, currency FROM dated WHERE currency IS NOT NULL)
SELECT hour_start, channel, currency, count(seq) AS order_count, coalesce(sum(amount), 0)::BIGINT AS total_amount
FROM (FROM hours, series) LEFT JOIN dated USING (hour_start, channel, currency)
GROUP BY ALL
