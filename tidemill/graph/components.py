"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020).

Propagating the minimum id takes as many iterations as the graph's diameter. Instead, each vertex is merged
into the neighbour with the smallest hash, which shrinks every component by a constant factor per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.graph.structure import (
    VERTEX,
    symmetrize_edges,
    simple_undirected,
    remap_vertex_ids,
    vertex_ids,
)
from tidemill.plans.lineage import SnapshotStore, materialize


def connected_components(
    edges: DataFrame, vertices: DataFrame | None = None
) -> DataFrame:
    """Return each vertex's ``component_id`` (the smallest id in its component) and ``component_size``."""
    mappings: list[DataFrame] = []
    remaining_edges = edges
    snapshots = SnapshotStore()
    while True:
        undirected_edges, metrics = snapshots.save(
            simple_undirected(remaining_edges).select("src", "dst"), links=F.count("*")
        )
        if not metrics["links"]:
            break
        mappings.append(
            materialize(_find_min_hash_neighbours(undirected_edges, seed=len(mappings)))
        )
        remaining_edges = remap_vertex_ids(undirected_edges, mappings[-1], "leader")

    # Compose the mappings in reverse order, starting from the smallest table.
    identity_mapping = vertex_ids(edges, vertices).withColumn("leader", F.col(VERTEX))
    roots, *earlier_mappings = [*reversed(mappings), identity_mapping]
    for mapping in earlier_mappings:
        joined = mapping.join(roots.toDF("leader", "root"), "leader", "left")
        roots = joined.select(VERTEX, F.coalesce("root", "leader").alias("leader"))
    roots = materialize(roots)
    components = roots.groupBy("leader").agg(
        F.min(VERTEX).alias("component_id"), F.count("*").alias("component_size")
    )
    # Materialize first: Spark splits a giant component's skewed partition only if both join sides are plain shuffles.
    return roots.join(materialize(components), "leader").drop("leader")


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the vertex with the smallest hash among itself and its neighbours."""
    candidates = symmetrize_edges(edges).select(
        F.col("src").alias(VERTEX), F.explode(F.array("src", "dst")).alias("leader")
    )
    return candidates.groupBy(VERTEX).agg(
        F.min_by("leader", F.xxhash64(F.lit(str(seed)), "leader")).alias("leader")
    )
