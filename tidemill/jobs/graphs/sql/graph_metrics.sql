WITH neighbours AS (
         SELECT src, dst FROM graph_edges WHERE src <> dst UNION SELECT dst, src FROM graph_edges WHERE src <> dst
     ),
     ranked AS (
         SELECT *, count(*) OVER (PARTITION BY src) AS d, count(*) OVER (PARTITION BY dst) AS other FROM neighbours
     ),
     closed AS (
         SELECT a.src, count(*) // 2 AS triangles
         FROM neighbours a JOIN neighbours b ON b.src = a.dst JOIN neighbours c ON c.src = b.dst AND c.dst = a.src
         GROUP BY a.src
     ),
     vertices AS (
         SELECT d, count(*) FILTER ((other, dst) > (d, src)) AS h, coalesce(any_value(triangles), 0) AS t
         FROM ranked LEFT JOIN closed USING (src)
         GROUP BY src, d
     )
SELECT count(*) AS vertex_count,
       coalesce(sum(d) // 2, 0)::BIGINT AS edge_count,
       coalesce(sum(d * (d - 1) // 2), 0)::BIGINT AS triplet_count,
       max(d) AS max_degree,
       avg(d) AS average_degree,
       sum(d) / (count(*) * (count(*) - 1)) AS density,
       coalesce(sum(t) // 3, 0)::BIGINT AS triangle_count,
       sum(t) / nullif(triplet_count, 0) AS global_clustering,
       avg(CASE WHEN d > 1 THEN 2 * t / (d * (d - 1)) ELSE 0 END) AS average_clustering,
       coalesce(sum(h * (h - 1) // 2), 0)::BIGINT AS triangle_triplets,
       coalesce(sum(h * (h - 1) // 2 + h * (d - h)), 0)::BIGINT AS rectangle_triplets
FROM vertices
