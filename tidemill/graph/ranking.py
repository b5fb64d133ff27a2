"""Link analysis (PageRank and HITS) for simple directed graphs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import make_struct, sum_or_zero
from tidemill.graph.messages import own, propagate, message_value, routes_along
from tidemill.graph.structure import VERTEX, reverse_edges, vertex_ids
from tidemill.plans.lineage import SnapshotStore, materialize

# Scores grow by at most a factor of the edge count per iteration, so this interval stays far from overflow.
_NORMALIZATION_INTERVAL = 5


def _with_out_degree(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized vertices with their ``out_degree``, and the vertex count (1 for an empty graph)."""
    endpoints = [
        make_struct(**{VERTEX: F.col(endpoint), "sends": F.lit(endpoint == "src")})
        for endpoint in ("src", "dst")
    ]
    out_degrees = (
        edges.select(F.inline(F.array(*endpoints)))
        .groupBy(VERTEX)
        .agg(F.count_if("sends").alias("out_degree"))
    )
    vertices, metrics = SnapshotStore().save(out_degrees, vertices=F.count("*"))
    return vertices, max(metrics["vertices"], 1)


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    iterations: int = 10,
    threshold: float | None = None,
) -> DataFrame:
    """Return each vertex's PageRank ``score``.

    The scores of dangling vertices (those without outgoing edges) are redistributed evenly, so scores sum to 1.
    If ``threshold`` is set, stop once the total absolute change in scores falls below it.
    """
    if not 0 <= damping <= 1:
        raise ValueError(f"a damping factor lies between 0 and 1, unlike {damping}")
    edges = materialize(edges)
    vertices, num_vertices = _with_out_degree(edges)
    metric_exprs = {
        "stranded": sum_or_zero(F.when(F.col("out_degree") == 0, F.col("score"))),
        "change": sum_or_zero("change"),
    }
    snapshots = SnapshotStore()
    state, metrics = snapshots.save(
        vertices.withColumns({"score": F.lit(1 / num_vertices), "change": F.lit(0.0)}),
        **metric_exprs,
    )
    incoming = sum_or_zero(message_value(F.col("score") / F.col("out_degree")))
    with routes_along(edges, vertices) as routes:
        for _ in range(iterations):
            score = (
                1 - damping + damping * metrics["stranded"]
            ) / num_vertices + damping * incoming
            updated = (
                routes.deliver(state)
                .groupBy(VERTEX)
                .agg(
                    own("out_degree").alias("out_degree"),
                    score.alias("score"),
                    F.abs(score - own("score")).alias("change"),
                )
            )
            state, metrics = snapshots.save(updated, **metric_exprs)
            if threshold is not None and metrics["change"] < threshold:
                break
    return state.select(VERTEX, "score")


def delta_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    iterations: int = 100,
    tolerance: float = 0.0001,
) -> DataFrame:
    """Return each vertex's PageRank ``score``, propagating only deltas above ``tolerance`` times the mean score.

    The scores of dangling vertices (those without outgoing edges) are not redistributed, so scores can sum
    to less than 1.
    """
    edges = materialize(edges)
    vertices, num_vertices = _with_out_degree(edges)
    incoming = sum_or_zero(
        message_value(damping * F.col("change") / F.col("out_degree"))
    )
    out_degree = own("out_degree").alias("out_degree")
    initial_score = (1 - damping) / num_vertices + incoming
    delta = F.when(F.abs(incoming) > tolerance / num_vertices, incoming).otherwise(0.0)

    def apply_deltas(messages: DataFrame) -> DataFrame:
        return messages.groupBy(VERTEX).agg(
            out_degree, (own("score") + delta).alias("score"), delta.alias("change")
        )

    has_changed = F.col("change") != 0
    with routes_along(edges, vertices, sends=has_changed) as routes:
        initial_state = (
            routes.deliver(vertices.withColumn("change", F.lit(1 / num_vertices)))
            .groupBy(VERTEX)
            .agg(
                out_degree,
                initial_score.alias("score"),
                (initial_score - 1 / num_vertices).alias("change"),
            )
        )
        state = propagate(
            routes, initial_state, apply_deltas, iterations, is_active=has_changed
        )
    return state.select(VERTEX, "score")


def hubs_and_authorities(
    edges: DataFrame, iterations: int = 10, threshold: float | None = None
) -> DataFrame:
    """Return each vertex's HITS ``hub`` and ``authority`` scores (Kleinberg 1999), with each column L2-normalized.

    If ``threshold`` is set, stop once the total absolute change across both scores falls below it.
    """
    edges = materialize(edges)
    vertices = materialize(vertex_ids(edges))
    state = vertices.withColumns({"hub": F.lit(1.0), "authority": F.lit(0.0)})
    interval = _NORMALIZATION_INTERVAL if threshold is None else 1
    squared_norms = {
        name: sum_or_zero(F.col(name) * F.col(name)) for name in ("hub", "authority")
    }
    authority_agg = sum_or_zero(message_value("hub")).alias("authority")
    hub_aggs = sum_or_zero(message_value("authority")).alias("hub"), own(
        "authority"
    ).alias("authority")
    snapshots = SnapshotStore()
    with routes_along(edges, vertices) as forward_routes, routes_along(
        reverse_edges(edges), vertices
    ) as backward_routes:
        for iteration in range(0, iterations, interval):
            previous = state
            for _ in range(min(interval, iterations - iteration)):
                authorities = (
                    forward_routes.deliver(state).groupBy(VERTEX).agg(authority_agg)
                )
                state = (
                    backward_routes.deliver(authorities).groupBy(VERTEX).agg(*hub_aggs)
                )
            state, metrics = snapshots.save(state, **squared_norms)
            state = state.withColumns(
                {
                    name: F.col(name) / (math.sqrt(total) or 1)
                    for name, total in metrics.items()
                }
            )
            if (
                threshold is not None
                and _total_score_change(previous, state) < threshold
            ):
                break
    return state


def _total_score_change(previous: DataFrame, current: DataFrame) -> float:
    joined = current.join(previous.toDF(VERTEX, "old_hub", "old_authority"), VERTEX)
    abs_change = F.abs(F.col("hub") - F.col("old_hub")) + F.abs(
        F.col("authority") - F.col("old_authority")
    )
    return joined.agg(sum_or_zero(abs_change)).first()[0]
