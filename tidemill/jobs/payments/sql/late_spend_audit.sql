WITH timed AS (
    SELECT date_trunc('hour', ts) AS hour_start, amount,
           max(epoch_ms(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 100 AS watermark
    FROM card_transactions
    WHERE ts IS NOT NULL
), judged AS (
    SELECT *, coalesce(watermark - (epoch_ms(hour_start) + 3599999), -1) AS overdue FROM timed
)
SELECT hour_start,
       count(*) FILTER (overdue < 0) AS on_time_count,
       count(*) FILTER (overdue >= 0 AND overdue < 600000) AS late_count,
       count(*) FILTER (overdue >= 600000) AS dropped_count,
       coalesce(sum(amount) FILTER (overdue < 0), 0) AS first_amount,
       coalesce(sum(amount) FILTER (overdue < 600000), 0) AS final_amount
FROM judged
GROUP BY hour_start
