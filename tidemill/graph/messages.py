"""Pregel-style message passing: each vertex sends its state along its edges and updates it from incoming messages."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import ColumnLike, as_column
from tidemill.graph.structure import VERTEX
from tidemill.plans.iteration import non_adaptive_execution, iterate
from tidemill.plans.sizing import (
    get_max_slices,
    materialize_on_driver,
    get_target_slice_rows,
    estimate_num_partitions,
)

IS_OWN = "is_own"

_CHECKPOINT_INTERVAL = 5
_MAX_ROUTES_PER_TASK = 5_000_000
_SELF_SALT = -1


def own(value: ColumnLike) -> Column:
    """Return an aggregate over a vertex's messages that extracts ``value`` from its own state."""
    return F.max(F.when(F.col(IS_OWN), as_column(value)))


def message_value(value: ColumnLike) -> Column:
    """Return ``value`` for messages received along an edge, and null for the row carrying the vertex's own state."""
    return F.when(~F.col(IS_OWN), as_column(value))


@dataclass(frozen=True)
class RoutingTable:
    """Edges that are partitioned and sorted once, so that each iteration shuffles only vertex state.

    Each vertex also has a route to itself, so an iteration reads the state only once and many iterations fit
    in one query plan. The edges of a hub (a skewed source) are salted, and its state is replicated to each salt
    bucket. With a ``sends`` condition, self-routes use a dedicated salt, so the state of vertices that do not
    send is never joined to their edges.
    """

    _edges: DataFrame
    _hubs: DataFrame | None
    _sends: Column | None

    @property
    def has_hubs(self) -> bool:
        return self._hubs is not None

    def deliver(self, state: DataFrame) -> DataFrame:
        """Return one message per route: the receiving ``vertex_id``, ``is_own``, edge columns and sender state."""
        senders = state.withColumnRenamed(VERTEX, "src")
        join_keys = ["src"]
        if "_lane" in self._edges.columns:
            senders, num_salts = _with_salt_counts(senders, self._hubs)
            max_salt = F.when(
                F.lit(True) if self._sends is None else self._sends, num_salts - 1
            ).otherwise(_SELF_SALT)
            senders = senders.withColumn(
                "_lane", F.explode(F.sequence(F.lit(_SELF_SALT), max_salt))
            )
            join_keys = ["src", "_lane"]
        return self._edges.join(senders.hint("merge"), join_keys).withColumnRenamed(
            "dst", VERTEX
        )


def _with_salt_counts(
    df: DataFrame, hubs: DataFrame | None
) -> tuple[DataFrame, Column]:
    return (
        (df, F.lit(1))
        if hubs is None
        else (df.join(hubs, "src", "left"), F.coalesce("_lanes", F.lit(1)))
    )


@contextmanager
def routes_along(
    edges: DataFrame, vertices: DataFrame, sends: Column | None = None
) -> Iterator[RoutingTable]:
    """Build a routing table from materialized edges and vertices, and persist it for the ``with`` block.

    Results must be materialized before the block exits. ``sends`` is a condition on the vertex state
    that selects which vertices send messages along their edges. By default all do.
    """
    spark = edges.sparkSession
    self_routes = vertices.select(
        F.col(VERTEX).alias("src"),
        F.col(VERTEX).alias("dst"),
        F.lit(True).alias(IS_OWN),
    )
    routes = edges.withColumn(IS_OWN, F.lit(False)).unionByName(
        self_routes, allowMissingColumns=True
    )
    num_routes = routes.count()
    hubs = _find_skewed_sources(routes, num_routes)
    partition_keys = ["src"]
    if hubs is not None or sends is not None:
        routes, num_salts = _with_salt_counts(routes, hubs)
        salt = F.when(F.col(IS_OWN), _SELF_SALT).otherwise(
            F.pmod(F.hash("dst"), num_salts)
        )
        routes = routes.withColumn("_lane", salt).drop("_lanes")
        partition_keys.append("_lane")
    num_partitions = max(
        estimate_num_partitions(spark, num_routes),
        math.ceil(num_routes / _MAX_ROUTES_PER_TASK),
        2,
    )
    with non_adaptive_execution(spark, num_partitions):
        cached_routes = (
            routes.repartition(num_partitions, *partition_keys)
            .sortWithinPartitions(*partition_keys)
            .persist()
        )
        try:
            yield RoutingTable(cached_routes, hubs, sends)
        finally:
            cached_routes.unpersist()


def _find_skewed_sources(edges: DataFrame, num_edges: int) -> DataFrame | None:
    """Return salt counts for the sources with more edges than one task should process, or None if there are none.

    Only a few sources can exceed that limit, so the result is safe to broadcast.
    """
    rows_per_task = get_target_slice_rows(edges.sparkSession, num_edges)
    if num_edges <= rows_per_task:
        return None
    salt_counts = edges.groupBy("src").agg(
        F.ceil(F.count("*") / rows_per_task).cast("int").alias("_lanes")
    )
    hubs = materialize_on_driver(
        salt_counts.where(F.col("_lanes") > 1), get_max_slices(edges.sparkSession)
    )
    return None if hubs.isEmpty() else F.broadcast(hubs)


def propagate(
    routes: RoutingTable,
    state: DataFrame,
    gather: Callable[[DataFrame], DataFrame],
    iterations: int | None = None,
    is_active: Column | None = None,
) -> DataFrame:
    """Aggregate messages into the next state with ``gather``, ``iterations`` times or until no vertex is active."""
    any_active = None if is_active is None else F.bool_or(is_active)
    return iterate(
        state,
        lambda current: gather(routes.deliver(current)),
        iterations,
        any_active,
        _CHECKPOINT_INTERVAL,
    )
