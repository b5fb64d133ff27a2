WITH edges AS (SELECT DISTINCT src, dst FROM graph_edges WHERE src <> dst),
     neighbours AS (SELECT src AS vertex_id, dst AS neighbour FROM edges UNION SELECT dst, src FROM edges),
     sizes AS (SELECT vertex_id, count(*) * (count(*) - 1) AS possible FROM neighbours GROUP BY vertex_id),
     around AS (
         SELECT a.vertex_id, count(*) AS arcs
         FROM edges
         JOIN neighbours a ON a.neighbour = src
         JOIN neighbours b ON b.neighbour = dst AND b.vertex_id = a.vertex_id
         GROUP BY a.vertex_id
     )
SELECT count(*) AS vertex_count,
       (SELECT count(*) FROM edges) AS edge_count,
       (SELECT count(*) FROM (FROM edges EXCEPT SELECT dst, src FROM edges)) AS one_way_pairs,
       (SELECT count(*) // 2 FROM (FROM edges INTERSECT SELECT dst, src FROM edges)) AS mutual_pairs,
       (SELECT max(degree) FROM (SELECT count(*) AS degree FROM edges GROUP BY dst)) AS max_in_degree,
       (SELECT max(degree) FROM (SELECT count(*) AS degree FROM edges GROUP BY src)) AS max_out_degree,
       (SELECT count(*) FROM edges) / nullif(count(*) * (count(*) - 1), 0) AS density,
       coalesce(sum(arcs), 0) / nullif(sum(possible), 0) AS global_clustering,
       avg(coalesce(arcs / possible, 0)) AS average_clustering
FROM sizes LEFT JOIN around USING (vertex_id)
