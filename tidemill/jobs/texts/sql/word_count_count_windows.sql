-- By Unicode's full rules, which lower() here lacks, İ becomes an i and a combining dot.
WITH counts AS (
    SELECT word, count(*) AS occurrences
    FROM (
        SELECT unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) AS word
        FROM documents
    )
    GROUP BY word
)
SELECT word, firing_no, CASE WHEN firing_no = 1 THEN 5 ELSE 10 END::BIGINT AS window_count
FROM (SELECT word, unnest(generate_series(1, occurrences // 5)) AS firing_no FROM counts)
