WITH links AS (
    SELECT least(src, dst) AS low, greatest(src, dst) AS high, count(DISTINCT src) AS arcs FROM graph_edges
    WHERE src <> dst GROUP BY ALL
)
SELECT ab.low AS vertex_a, ab.high AS vertex_b, bc.high AS vertex_c, (ab.arcs + bc.arcs + ac.arcs)::INT AS arc_count
FROM links ab JOIN links bc ON bc.low = ab.high JOIN links ac ON ac.low = ab.low AND ac.high = bc.high
