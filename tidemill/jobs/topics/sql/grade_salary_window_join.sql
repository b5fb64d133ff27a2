WITH messages AS (
    SELECT seq, topic, time_bucket(INTERVAL 2 SECOND, appended_at) AS window_start,
           split_part(try(decode(payload)), ',', 1) AS person,
           try_cast(split_part(try(decode(payload)), ',', 2) AS INT) AS number
    FROM topic_records
    WHERE regexp_full_match(try(decode(payload)), '[^,]+,[0-9]{1,9}')
)
SELECT g.seq AS grade_seq, s.seq AS salary_seq, window_start, person, g.number AS grade, s.number AS salary
FROM messages g JOIN messages s USING (window_start, person)
WHERE g.topic = 'grades' AND s.topic = 'salaries'
