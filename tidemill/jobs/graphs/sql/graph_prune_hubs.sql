WITH neighbours AS (
         SELECT src, dst FROM graph_edges WHERE src <> dst UNION SELECT dst, src FROM graph_edges WHERE src <> dst
     ),
     kept AS (
         SELECT src AS id, row_number() OVER (ORDER BY src) - 1 AS number
         FROM neighbours
         GROUP BY src
         HAVING count(*) <= 20
     )
SELECT src AS vertex_a, dst AS vertex_b, a.number AS index_a, b.number AS index_b,
       count(*) OVER (PARTITION BY src) AS degree_a, count(*) OVER (PARTITION BY dst) AS degree_b
FROM neighbours JOIN kept a ON a.id = src JOIN kept b ON b.id = dst
QUALIFY src < dst
