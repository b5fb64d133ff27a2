SELECT time_bucket(INTERVAL 5 SECOND, appended_at) AS window_start, word, count(*) AS occurrences
FROM (
    SELECT appended_at, unnest(regexp_split_to_array(try(decode(payload)), '[ \t\n\v\f\r]')) AS word
    FROM topic_records
    WHERE topic = 'chat'
)
WHERE word <> ''
GROUP BY ALL
