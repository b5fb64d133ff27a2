"""Jobs that validate, weight, prune and summarise the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import all_not_null, sum_or_zero
from tidemill.graph.structure import (
    VERTEX,
    symmetrize_edges,
    flag_known_endpoints,
    index_vertices,
    degrees,
    count_edges_between_groups,
    aggregate_edges,
    simple_undirected,
    group_vertices,
    join_vertex_attributes,
)
from tidemill.operators.joins import join_on
from tidemill.plans.lineage import materialize
from tidemill.sources.formats import CSV, PARQUET
from tidemill.sources.tables import read_table


def graph_import(
    spark: SparkSession,
    data_dir: str,
    *,
    vertices: str | None = None,
    edges: str | None = None,
    output: str | None = None,
    rejects: str | None = None,
) -> DataFrame:
    """Store the input as a simple undirected graph, writing edges with an unknown endpoint to ``rejects``.

    Each edge appears in both directions. ``survives_clip`` indicates whether it would remain if only input
    edges with ``src > dst`` were kept.
    """
    categories = read_table(spark, data_dir, "graph_vertices", vertices).select(
        VERTEX, "category"
    )
    flagged_edges = materialize(
        flag_known_endpoints(
            read_table(spark, data_dir, "graph_edges", edges), categories
        )
    )
    is_valid = F.col("src_known") & F.col("dst_known")
    PARQUET.store(flagged_edges.where(~is_valid), rejects)

    undirected_edges = simple_undirected(
        flagged_edges.where(is_valid),
        F.count("*").alias("merged_edges"),
        F.min("weight").alias("weight"),
    )
    symmetric_edges = join_vertex_attributes(
        symmetrize_edges(
            undirected_edges.drop("forward").withColumnRenamed(
                "backward", "survives_clip"
            )
        ),
        categories,
    )
    output_cols = (
        "src",
        "dst",
        "merged_edges",
        "weight",
        "src_category",
        "dst_category",
        "survives_clip",
    )
    return PARQUET.store(symmetric_edges.select(*output_cols), output)


def euclidean_edge_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    vertices: str | None = None,
    edges: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Weight each distinct edge between known vertices by its Euclidean length and write the result to CSV."""
    positions = read_table(spark, data_dir, "graph_vertices", vertices).select(
        VERTEX, "pos_x", "pos_y"
    )
    edges_with_positions = join_vertex_attributes(
        read_table(spark, data_dir, "graph_edges", edges)
        .select("src", "dst")
        .distinct(),
        positions,
    )
    distance = F.hypot(
        F.col("src_pos_x") - F.col("dst_pos_x"), F.col("src_pos_y") - F.col("dst_pos_y")
    )
    return CSV.store(
        edges_with_positions.select("src", "dst", distance.alias("weight")), output
    )


def vertex_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's degrees, incoming weight, minimum-weight out-neighbour and same-category neighbour count."""
    vertices = read_table(spark, data_dir, "graph_vertices").select(VERTEX, "category")
    is_forward = F.col("src") < F.col("dst")
    weight = F.col("weight")
    min_weight_aggs = F.min(F.when(is_forward, weight)).alias("upwards"), F.min(
        F.when(~is_forward, weight)
    ).alias("downwards")
    edges = join_vertex_attributes(
        simple_undirected(read_table(spark, data_dir, "graph_edges"), *min_weight_aggs),
        vertices,
        "left",
    )

    has_lower_id = F.col(VERTEX) < F.col("neighbour")
    out_weight = F.when(has_lower_id, F.col("upwards")).otherwise(F.col("downwards"))
    in_weight = F.when(has_lower_id, F.col("downwards")).otherwise(F.col("upwards"))
    vertex_stats = aggregate_edges(
        edges,
        "all",
        F.count_if("backward").alias("in_degree"),
        F.count_if("forward").alias("out_degree"),
        F.count("*").alias("degree"),
        sum_or_zero(in_weight).alias("in_weight"),
        F.min_by(
            "neighbour",
            F.when(all_not_null(out_weight), F.struct(out_weight, "neighbour")),
        ).alias("lightest_target"),
        F.count_if(F.col("src_category") == F.col("dst_category")).alias(
            "same_category"
        ),
    )
    return (
        vertices.select(VERTEX)
        .join(vertex_stats, VERTEX, "left")
        .fillna(0, vertex_stats.drop(VERTEX, "lightest_target").columns)
    )


def graph_prune_hubs(
    spark: SparkSession, data_dir: str, *, max_degree: int = 20
) -> DataFrame:
    """Remove vertices with a degree above ``max_degree``, reindex the rest, and add endpoint degrees to each edge."""
    edges = materialize(simple_undirected(read_table(spark, data_dir, "graph_edges")))
    non_hub_vertices = materialize(
        degrees(edges).where(F.col("degree") <= max_degree).select(VERTEX)
    )
    pruned_edges = materialize(
        join_vertex_attributes(edges, index_vertices(non_hub_vertices))
    )
    edges_with_degrees = join_vertex_attributes(
        pruned_edges, degrees(pruned_edges).select(VERTEX, "degree")
    )
    output_cols = "src", "dst", "src_index", "dst_index", "src_degree", "dst_degree"
    return edges_with_degrees.select(*output_cols).toDF(
        "vertex_a", "vertex_b", "index_a", "index_b", "degree_a", "degree_b"
    )


def graph_summary(
    spark: SparkSession, data_dir: str, *, groups_output: str | None = None
) -> DataFrame:
    """Group vertices by category and count the edges of each kind between groups.

    The groups, each with a representative vertex and its size, are written to a separate table.
    """
    vertices = read_table(spark, data_dir, "graph_vertices")
    group_sizes = PARQUET.store(
        group_vertices(vertices, "category"), groups_output
    ).select("category", "size")
    summary_df = count_edges_between_groups(
        read_table(spark, data_dir, "graph_edges"), vertices, "category", ["kind"]
    )
    for endpoint in ("src", "dst"):
        join_keys = [f"{endpoint}_category"]
        summary_df = join_on(
            summary_df,
            group_sizes.toDF(*join_keys, f"{endpoint}_size"),
            join_keys,
            null_safe=join_keys,
        )
    return summary_df
