"""Reachability and shortest-path jobs."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.graph import components, paths
from tidemill.graph.structure import VERTEX, vertex_ids
from tidemill.plans.lineage import materialize
from tidemill.sources.formats import CSV, PARQUET, delimited_format
from tidemill.sources.tables import read_table
from tidemill.storage import resolve_output_path

UNREACHABLE = sys.float_info.max

_COST_TOLERANCE = 1e-9


def connected_components(
    spark: SparkSession,
    data_dir: str,
    *,
    vertices: str | None = None,
    edges: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Label each vertex with the minimum id and size of its weakly connected component and write the result to CSV."""
    vertices_df = read_table(spark, data_dir, "graph_vertices", vertices)
    return CSV.store(
        components.connected_components(
            read_table(spark, data_dir, "graph_edges", edges), vertices_df
        ),
        output,
    )


def transitive_closure(
    spark: SparkSession,
    data_dir: str,
    *,
    edges: str | None = None,
    kind: str = "owns",
    iterations: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Write the transitive closure of ``kind`` edges as space-delimited text, extending paths one hop per iteration."""
    filtered_edges = read_table(spark, data_dir, "graph_edges", edges).where(
        F.col("kind") == kind
    )
    return delimited_format(" ").store(
        paths.transitive_closure(filtered_edges, iterations), output
    )


def shortest_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    source: int | None = None,
    vertices: str | None = None,
    edges: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute the minimum cost and minimum hop count from ``source`` to every vertex and write them to CSV.

    Edges with a null or negative weight are ignored. ``source`` defaults to the smallest ``src`` among the
    remaining edges. Unreachable vertices get the largest finite double as their cost.
    """
    all_edges = read_table(spark, data_dir, "graph_edges", edges)
    valid_edges = all_edges.where(F.col("weight") >= 0)
    if source is None:
        source = valid_edges.agg(F.min("src")).first()[0]
    all_vertices = vertex_ids(
        all_edges, read_table(spark, data_dir, "graph_vertices", vertices)
    )
    distances = all_vertices.join(
        paths.shortest_distances(paths.min_weight_edges(valid_edges), source),
        VERTEX,
        "left",
    )
    path_cost = F.coalesce("cost", F.lit(UNREACHABLE)).alias("path_cost")
    return CSV.store(distances.select(VERTEX, path_cost, "hops"), output)


def shortest_paths_edge_removal(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute shortest distances from the smallest ``src``, remove its minimum-weight edge, and update incrementally.

    The output directory holds the original ``distances`` and ``path_edges``, plus the ``updated`` distances.
    """
    edges = materialize(
        paths.min_weight_edges(
            read_table(spark, data_dir, "graph_edges").where(F.col("weight") > 0)
        )
    )
    source, target = edges.orderBy("src", "weight", "dst").select(
        "src", "dst"
    ).first() or (None, None)
    output_dir = resolve_output_path(spark, output)
    distances = PARQUET.store(
        paths.shortest_distances(edges, source).drop("hops"),
        (output_dir / "distances").uri,
    )
    path_edges = PARQUET.store(
        paths.shortest_path_edges(edges, distances), (output_dir / "path_edges").uri
    )

    recomputed_distances = paths.update_distances(
        edges,
        distances,
        path_edges,
        (F.col("src") == source) & (F.col("dst") == target),
    )
    joined_df = distances.toDF(VERTEX, "old_cost").join(
        recomputed_distances.fillna(UNREACHABLE, "cost"), VERTEX, "left"
    )
    new_cost = F.coalesce("cost", "old_cost")
    is_invalidated = new_cost - F.col("old_cost") > _COST_TOLERANCE
    updated_distances = joined_df.select(
        VERTEX,
        "old_cost",
        new_cost.alias("new_cost"),
        is_invalidated.alias("invalidated"),
    )
    return PARQUET.store(updated_distances, (output_dir / "updated").uri)
