WITH neighbours AS (
         SELECT src, dst FROM graph_edges WHERE src <> dst UNION SELECT dst, src FROM graph_edges WHERE src <> dst
     ),
     sized AS (SELECT *, count(*) OVER (PARTITION BY dst) AS degree FROM neighbours)
SELECT a.src AS vertex_a, b.src AS vertex_b, count(*) AS shared_count, sum(1 / ln(a.degree)) AS score
FROM sized a JOIN sized b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src
HAVING score >= 1
