WITH messages AS (
    SELECT seq, string_split(try(decode(payload)), ',') AS fields, fields[1] AS word,
           try_cast(fields[2] AS INT) AS frequency, try_cast(fields[3] AS BIGINT) AS event_ms
    FROM topic_records
    WHERE topic = 'word_freq' AND regexp_full_match(try(decode(payload)), '[^,]+,-?[0-9]+,-?[0-9]+')
)
SELECT seq, word, (sum(frequency) OVER (PARTITION BY word ORDER BY seq))::BIGINT AS total, event_ms
FROM messages
WHERE frequency IS NOT NULL AND event_ms IS NOT NULL
