WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector,
           sqrt(list_sum([x::DOUBLE ** 2 FOR x IN embedding IF isfinite(x)])) AS size
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), entries AS (
    SELECT vec_id, unnest(range(1, 66))::INT AS place, unnest([x / size FOR x IN vector] || [1::DOUBLE]) AS entry
    FROM usable
    WHERE size > 0
)
SELECT a.place AS row_no, b.place AS col_no, avg(a.entry * b.entry) AS moment
FROM entries a JOIN entries b ON a.vec_id = b.vec_id AND a.place <= b.place
GROUP BY a.place, b.place
