WITH edges AS (SELECT src, dst, min(weight) AS weight FROM graph_edges WHERE src <> dst GROUP BY src, dst),
     neighbours AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges)
SELECT vertex_id,
       (SELECT count(*) FROM edges WHERE dst = v.vertex_id) AS in_degree,
       (SELECT count(*) FROM edges WHERE src = v.vertex_id) AS out_degree,
       (SELECT count(*) FROM neighbours WHERE src = v.vertex_id) AS degree,
       coalesce((SELECT sum(weight) FROM edges WHERE dst = v.vertex_id), 0) AS in_weight,
       (SELECT first(dst ORDER BY weight, dst) FROM edges
           WHERE src = v.vertex_id AND weight IS NOT NULL) AS lightest_target,
       (SELECT count(*) FROM neighbours JOIN graph_vertices n ON n.vertex_id = dst
        WHERE src = v.vertex_id AND n.category = v.category) AS same_category
FROM graph_vertices v
