SELECT e.seq AS error_seq, count(t.seq) AS transaction_count, count(*) FILTER (t.amount > 500) AS large_count
FROM (SELECT * FROM site_events WHERE event_name = 'error' AND ts IS NOT NULL) e
LEFT JOIN card_transactions t ON t.ts >= e.ts - INTERVAL 10 SECOND AND t.ts <= e.ts + INTERVAL 10 SECOND
GROUP BY e.seq
