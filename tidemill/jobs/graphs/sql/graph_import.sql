WITH both_ways AS (
    SELECT src, dst, weight, src > dst AS descends FROM graph_edges
    UNION ALL SELECT dst, src, weight, src > dst FROM graph_edges
)
SELECT src, dst, count(*) AS merged_edges, min(weight) AS weight, s.category AS src_category,
       d.category AS dst_category,
       bool_or(descends) AS survives_clip
FROM both_ways JOIN graph_vertices s ON s.vertex_id = src JOIN graph_vertices d ON d.vertex_id = dst
WHERE src <> dst
GROUP BY src, dst, s.category, d.category
