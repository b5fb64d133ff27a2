"""Shortest paths and reachability in a directed graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import all_not_null
from tidemill.graph.messages import IS_OWN, own, propagate, routes_along
from tidemill.graph.structure import (
    VERTEX,
    vertex_ids,
    join_vertex_attributes,
    remove_self_loops,
)
from tidemill.plans.iteration import expand_frontier
from tidemill.plans.lineage import materialize
from tidemill.plans.tiles import tiled_join

# Up to this out-degree, a join's output size stays proportional to its input size.
_LOW_OUT_DEGREE_LIMIT = 100


def min_weight_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate parallel edges, keeping the minimum ``weight``."""
    return (
        remove_self_loops(edges)
        .groupBy("src", "dst")
        .agg(F.min("weight").alias("weight"))
    )


def _relax_edges(
    edges: DataFrame, initial_state: DataFrame, **edge_lengths: Column
) -> DataFrame:
    """Relax each named distance column by its edge length until convergence. Null marks an unreached vertex."""
    min_distances = {
        name: F.min(F.col(name) + F.when(F.col(IS_OWN), 0).otherwise(length))
        for name, length in edge_lengths.items()
    }
    has_improved = ~F.struct(*min_distances.values()).eqNullSafe(
        F.struct(*[own(name) for name in edge_lengths])
    )

    def gather_min_distances(messages: DataFrame) -> DataFrame:
        distances = [distance.alias(name) for name, distance in min_distances.items()]
        return messages.groupBy(VERTEX).agg(*distances, has_improved.alias("improved"))

    state = materialize(
        initial_state.withColumn("improved", all_not_null(*edge_lengths))
    )
    with routes_along(edges, state, sends=F.col("improved")) as routes:
        return propagate(
            routes, state, gather_min_distances, is_active=F.col("improved")
        ).drop("improved")


def shortest_distances(edges: DataFrame, source: int | None) -> DataFrame:
    """Return the minimum total weight (``cost``) and minimum ``hops`` of each vertex reachable from ``source``.

    Weights must be non-negative.
    """
    edges = materialize(edges)
    source_vertex = (
        edges.sparkSession.range(0, 1, numPartitions=1)
        .select(F.lit(source).cast("long").alias(VERTEX))
        .dropna()
    )
    initial_distance = F.when(F.col(VERTEX) == source, 0)
    initial_state = vertex_ids(edges, source_vertex).withColumns(
        {"cost": initial_distance.cast("double"), "hops": initial_distance}
    )
    return _relax_edges(
        edges, initial_state, cost=F.col("weight"), hops=F.lit(1)
    ).where(all_not_null("cost"))


def shortest_path_edges(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Return the edges that lie on at least one shortest path."""
    edges_with_costs = join_vertex_attributes(edges, distances.select(VERTEX, "cost"))
    return edges_with_costs.where(
        F.col("src_cost") + F.col("weight") == F.col("dst_cost")
    ).select(*edges.columns)


def update_distances(
    edges: DataFrame, distances: DataFrame, path_edges: DataFrame, is_removed: Column
) -> DataFrame:
    """Return the new ``cost``, or null if unreachable, of each vertex whose distance may change when edges are removed.

    Only vertices downstream of a removed shortest-path edge are affected. Their costs are recomputed
    from their unaffected neighbours, so the rest of the graph is excluded from the iteration.
    """
    removed_edge_targets = (
        path_edges.where(is_removed)
        .select(F.col("dst").alias(VERTEX), F.lit(0).alias("behind"))
        .distinct()
    )
    initial_state = distances.select(VERTEX).join(removed_edge_targets, VERTEX, "left")
    affected = _relax_edges(
        path_edges.select("src", "dst"), initial_state, behind=F.lit(0)
    ).where(all_not_null("behind"))

    incoming_edges = materialize(
        edges.where(~is_removed).join(affected, F.col("dst") == F.col(VERTEX), "semi")
    )
    unaffected = distances.select(VERTEX, "cost").join(affected, VERTEX, "anti")
    recomputed = _relax_edges(
        incoming_edges,
        vertex_ids(incoming_edges, affected).join(unaffected, VERTEX, "left"),
        cost=F.col("weight"),
    )
    return recomputed.join(affected, VERTEX, "semi")


def transitive_closure(edges: DataFrame, iterations: int | None = None) -> DataFrame:
    """Return the vertex pairs connected by a path, with the minimum ``hops``. Each iteration extends paths by one edge."""
    direct_edges = materialize(edges.select("src", "dst").distinct())
    next_hops = direct_edges.toDF("dst", "next")
    has_high_fanout = (
        not direct_edges.groupBy("src")
        .count()
        .where(F.col("count") > _LOW_OUT_DEGREE_LIMIT)
        .isEmpty()
    )

    def extend_paths(paths: DataFrame) -> DataFrame:
        joined = (
            tiled_join(paths, next_hops, ["dst"], F.lit(True))
            if has_high_fanout
            else paths.join(next_hops, "dst")
        )
        return joined.select(
            "src", F.col("next").alias("dst"), (F.col("hops") + 1).alias("hops")
        ).distinct()

    return expand_frontier(
        direct_edges.withColumn("hops", F.lit(1)),
        extend_paths,
        ["src", "dst"],
        iterations,
    )
