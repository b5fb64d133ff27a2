WITH split AS (
    SELECT seq, regexp_extract(line_text, '^' || rtrim(repeat('("(?:[^"]|"")*"|[^",]*),', 4), ',') || '$',
               ['a', 'b', 'c', 'd']) AS raw
    FROM file_lines
    WHERE file_path LIKE 'orders/%' AND file_path NOT LIKE '%.tmp' AND line_no <> 1 AND line_text <> ''
        AND line_text NOT LIKE '#%'
), unquoted AS (
    SELECT seq, [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
               FOR x IN [raw.a, raw.b, raw.c, raw.d]] AS f
    FROM split
), judged AS (
    SELECT *, coalesce(
        (f[1] IS NULL OR regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS INT) IS NOT NULL)
        AND (f[3] IS NULL OR regexp_full_match(f[3], '-?[0-9]+') AND try_cast(f[3] AS INT) IS NOT NULL)
        AND regexp_full_match(f[4], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?')
        AND try_cast(f[4] AS TIMESTAMP) IS NOT NULL, false) AS accepted
    FROM unquoted
)
SELECT seq, accepted, try_cast(f[1] AS INT) AS user_id, f[2] AS product, try_cast(f[3] AS INT) AS amount,
       try_cast(f[4] AS TIMESTAMP) AS ts
FROM judged
WHERE accepted
UNION ALL
SELECT seq, accepted, NULL, NULL, NULL, NULL FROM judged WHERE NOT accepted
