WITH edges AS (SELECT DISTINCT src, dst FROM graph_edges WHERE src <> dst),
     neighbours AS (SELECT src AS vertex_id, dst AS neighbour FROM edges UNION SELECT dst, src FROM edges),
     degrees AS (SELECT vertex_id, count(*) AS degree FROM neighbours GROUP BY vertex_id),
     around AS (
         SELECT a.vertex_id, count(*) AS arcs, count(DISTINCT (least(src, dst), greatest(src, dst))) AS links
         FROM edges JOIN neighbours a ON a.neighbour = src
         JOIN neighbours b ON b.neighbour = dst AND b.vertex_id = a.vertex_id
         GROUP BY a.vertex_id
     )
SELECT vertex_id, degree, coalesce(links, 0) AS triangle_count,
       2 * triangle_count / nullif(degree * (degree - 1), 0) AS score,
       coalesce(arcs, 0) / nullif(degree * (degree - 1), 0) AS directed_score
FROM degrees LEFT JOIN around USING (vertex_id)
