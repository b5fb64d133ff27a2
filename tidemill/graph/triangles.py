"""Triangle enumeration and clustering metrics. All functions operate on ``simple_undirected`` edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import or_zero, make_struct, sum_or_zero
from tidemill.functions.numbers import count_pairs, truncating_div
from tidemill.graph.structure import VERTEX, degrees, with_endpoint_degrees
from tidemill.plans.lineage import materialize
from tidemill.plans.sizing import get_shuffle_partitions

# Vertex index pairs for the sides of a triangle, and bit flags for the edge directions on a side.
SIDES = ((0, 1), (0, 2), (1, 2))
FORWARD, BACKWARD = 1, 2


def orient_by_degree(edges: DataFrame) -> DataFrame:
    """Orient each edge from its lower-degree endpoint to its higher-degree endpoint, breaking ties by id.

    This bounds every out-degree by ``sqrt(2 * edge_count)``, regardless of degree skew. ``arcs`` is a
    bitmask of the original edge directions relative to the new orientation.
    """
    edges_with_degrees = with_endpoint_degrees(edges, edges)

    def make_oriented_edge(
        src: str, dst: str, forward_col: str, backward_col: str
    ) -> Column:
        arcs = (
            F.col(forward_col).cast("int") * FORWARD
            + F.col(backward_col).cast("int") * BACKWARD
        )
        return make_struct(
            src=F.col(src), dst=F.col(dst), dst_degree=F.col(f"{dst}_degree"), arcs=arcs
        )

    keeps_direction = F.col("src_degree") <= F.col("dst_degree")
    oriented_edge = F.when(
        keeps_direction, make_oriented_edge("src", "dst", "forward", "backward")
    ).otherwise(make_oriented_edge("dst", "src", "backward", "forward"))
    return materialize(
        edges_with_degrees.select(oriented_edge.alias("link")).select("link.*")
    )


def find_triangles(oriented_edges: DataFrame) -> DataFrame:
    """Return one row per triangle with its vertices (``corners``) and the ``arcs`` of sides 0-1, 0-2 and 1-2.

    Each triangle is enumerated from its lowest-degree vertex, which avoids pairing up all neighbours of a hub.
    """
    edges_by_src = oriented_edges.repartition(
        get_shuffle_partitions(oriented_edges.sparkSession), "src"
    )
    ab_edges = edges_by_src.toDF("a", "b", "b_degree", "ab")
    ac_edges = edges_by_src.toDF("a", "c", "c_degree", "ac")
    wedges = ab_edges.join(ac_edges, "a").where(
        F.struct("b_degree", "b") < F.struct("c_degree", "c")
    )
    triangles = wedges.join(
        oriented_edges.drop("dst_degree").toDF("b", "c", "bc"), ["b", "c"]
    )
    return triangles.select(
        F.array("a", "b", "c").alias("corners"), F.array("ab", "ac", "bc").alias("arcs")
    )


def compute_clustering_stats(oriented_edges: DataFrame) -> DataFrame:
    """Compute ``degree``, ``triangle_count``, ``neighbour_arcs`` and ``higher`` for each vertex.

    ``neighbour_arcs`` counts the directed edges between the vertex's neighbours. ``higher`` counts the
    neighbours that sort after it by degree and id.
    """
    corner_structs = [
        make_struct(
            **{
                VERTEX: F.col("corners")[corner],
                "opposite_arcs": F.bit_count(F.col("arcs")[2 - corner]),
            }
        )
        for corner in range(3)
    ]
    endpoint_structs = [
        make_struct(**{VERTEX: F.col(endpoint), "is_lower": F.lit(endpoint == "src")})
        for endpoint in ("src", "dst")
    ]
    incidences = (
        find_triangles(oriented_edges)
        .select(F.inline(F.array(*corner_structs)))
        .unionByName(
            oriented_edges.select(F.inline(F.array(*endpoint_structs))),
            allowMissingColumns=True,
        )
    )
    return incidences.groupBy(VERTEX).agg(
        F.count("is_lower").alias("degree"),
        F.count("opposite_arcs").alias("triangle_count"),
        sum_or_zero("opposite_arcs").alias("neighbour_arcs"),
        F.count_if("is_lower").alias("higher"),
    )


def metrics(edges: DataFrame) -> DataFrame:
    """Return one row of size, degree, density and clustering metrics. Ratios with a zero denominator are null."""
    degree = F.col("degree")
    oriented_out_degree = F.col("higher")
    vertex_count = F.count("*")
    degree_sum = sum_or_zero(degree)
    triplet_count = sum_or_zero(count_pairs(degree))
    closed_triplet_count = sum_or_zero("triangle_count")
    return compute_clustering_stats(orient_by_degree(edges)).agg(
        vertex_count.alias("vertex_count"),
        sum_or_zero(oriented_out_degree).alias("edge_count"),
        triplet_count.alias("triplet_count"),
        F.max(degree).alias("max_degree"),
        F.try_divide(degree_sum, vertex_count).alias("average_degree"),
        F.try_divide(degree_sum, vertex_count * (vertex_count - 1.0)).alias("density"),
        truncating_div(closed_triplet_count, 3).alias("triangle_count"),
        F.try_divide(closed_triplet_count, triplet_count).alias("global_clustering"),
        F.avg(or_zero(F.try_divide("triangle_count", count_pairs(degree)))).alias(
            "average_clustering"
        ),
        sum_or_zero(count_pairs(oriented_out_degree)).alias("triangle_triplets"),
        sum_or_zero(
            count_pairs(oriented_out_degree)
            + oriented_out_degree * (degree - oriented_out_degree)
        ).alias("rectangle_triplets"),
    )


def compute_directed_metrics(edges: DataFrame) -> DataFrame:
    """Return one row of directed graph metrics. Ratios with a zero denominator are null."""
    neighbour_arc_counts = compute_clustering_stats(orient_by_degree(edges)).select(
        VERTEX, "neighbour_arcs"
    )
    vertex_count = F.count("*")
    arc_count = sum_or_zero("out_degree")
    adjacent_pair_count = truncating_div(sum_or_zero("degree"), 2)
    max_neighbour_arcs = 2 * count_pairs("degree")
    return (
        degrees(edges)
        .join(neighbour_arc_counts, VERTEX)
        .agg(
            vertex_count.alias("vertex_count"),
            arc_count.alias("edge_count"),
            (2 * adjacent_pair_count - arc_count).alias("one_way_pairs"),
            (arc_count - adjacent_pair_count).alias("mutual_pairs"),
            F.max("in_degree").alias("max_in_degree"),
            F.max("out_degree").alias("max_out_degree"),
            F.try_divide(arc_count, vertex_count * (vertex_count - 1.0)).alias(
                "density"
            ),
            F.try_divide(F.sum("neighbour_arcs"), F.sum(max_neighbour_arcs)).alias(
                "global_clustering"
            ),
            F.avg(or_zero(F.try_divide("neighbour_arcs", max_neighbour_arcs))).alias(
                "average_clustering"
            ),
        )
    )
