WITH RECURSIVE paths AS (
    SELECT src, dst, 1 AS length FROM graph_edges WHERE kind = 'owns'
    UNION
    SELECT p.src, e.dst, length + 1 FROM paths p JOIN graph_edges e ON e.src = p.dst WHERE kind = 'owns' AND length < 11
)
SELECT src, dst, min(length) AS hops FROM paths GROUP BY src, dst
