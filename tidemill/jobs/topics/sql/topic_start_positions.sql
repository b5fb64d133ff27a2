WITH records AS (
    SELECT *, min(offset_no) FILTER (appended_at >= TIMESTAMP '2024-03-07') OVER log AS by_time,
           (min(offset_no) OVER log + max(offset_no) OVER log) >> 1 AS stored
    FROM topic_records
    WINDOW log AS (PARTITION BY topic, partition_no)
)
SELECT start_mode, topic, partition_no, min(offset_no) AS first_offset, max(offset_no) + 1 AS next_offset,
       count(*) AS record_count, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM (
    SELECT 'earliest' AS start_mode, * FROM records
    UNION ALL SELECT 'timestamp', * FROM records WHERE offset_no >= by_time
    UNION ALL SELECT 'offsets', * FROM records WHERE offset_no >= stored
)
GROUP BY ALL
