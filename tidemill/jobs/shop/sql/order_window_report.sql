WITH split AS (
    SELECT seq, regexp_extract(line_text, '^' || rtrim(repeat('("(?:[^"]|"")*"|[^",]*),', 4), ',') || '$',
               ['a', 'b', 'c', 'd']) AS raw
    FROM file_lines
    WHERE file_path LIKE 'orders/%.csv'
), unquoted AS (
    SELECT seq, [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
               FOR x IN [raw.a, raw.b, raw.c, raw.d]] AS f
    FROM split
), valid AS (
    SELECT seq, f[2] AS product, try_cast(f[3] AS INT) AS amount, epoch_ms(try_cast(f[4] AS TIMESTAMP)) AS ms
    FROM unquoted
    WHERE (f[1] IS NULL OR regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS INT) IS NOT NULL)
      AND (f[3] IS NULL OR regexp_full_match(f[3], '-?[0-9]+') AND amount IS NOT NULL)
      AND regexp_full_match(f[4], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?') AND ms IS NOT NULL
), timed AS (
    SELECT *, ms - (ms % 5000 + 5000) % 5000 AS start_ms,
           max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS watermark
    FROM valid
)
SELECT make_timestamp(start_ms * 1000) AS window_start, count(*) AS order_num, sum(amount)::BIGINT AS total_amount,
       count(DISTINCT product) AS unique_products
FROM timed
WHERE watermark IS NULL OR start_ms + 4999 > watermark
GROUP BY start_ms
