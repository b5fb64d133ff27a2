SELECT DISTINCT src, dst, sqrt((s.pos_x - d.pos_x) ** 2 + (s.pos_y - d.pos_y) ** 2) AS weight
FROM graph_edges JOIN graph_vertices s ON s.vertex_id = src JOIN graph_vertices d ON d.vertex_id = dst
