-- By Unicode's full rules, which lower() here lacks, İ becomes an i and a combining dot.
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) AS term
    FROM documents
), terms AS (
    SELECT doc_id, term, count(*) AS occurrences,
           row_number() OVER (PARTITION BY doc_id ORDER BY count(*) DESC, term) AS place
    FROM words
    WHERE term NOT IN (SELECT term FROM words GROUP BY term ORDER BY count(*) DESC, term LIMIT 20)
    GROUP BY doc_id, term
    QUALIFY place <= 3
)
SELECT doc_id, coalesce(place, 0)::INT AS term_no, term, occurrences FROM documents LEFT JOIN terms USING (doc_id)
