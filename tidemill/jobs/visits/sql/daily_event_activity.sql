SELECT date_trunc('day', ts)::TIMESTAMP AS day_start, count(*) AS event_count, sum(value) AS total_value,
       count(DISTINCT user_id) AS active_users
FROM events
WHERE ts IS NOT NULL
GROUP BY ALL
