WITH vertices AS (SELECT *, count(*) OVER (PARTITION BY category) AS size FROM graph_vertices)
SELECT s.category AS src_category, d.category AS dst_category, kind, count(*) AS edge_count, s.size AS src_size,
       d.size AS dst_size
FROM graph_edges JOIN vertices s ON s.vertex_id = src JOIN vertices d ON d.vertex_id = dst
GROUP BY ALL
