"""Connected components by iterative graph contraction.

Edges are partitioned evenly regardless of their endpoints, so high-degree vertices cause no skew. Each task finds the
components of its partition and labels each with the vertex that has the smallest hash. Every vertex is then merged
into its smallest-hash label across all partitions, and edges between different labels go on to the next iteration.
Partition size is bounded, so parallelism grows with the number of edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import find_component_roots, mix64
from tidemill.plans.lineage import SnapshotStore, materialize_and_clean_shuffle
from tidemill.plans.sizing import estimate_num_partitions

_MAX_EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each vertex (``member``) with its component id (``group``), ignoring self-loops."""
    mappings: list[DataFrame] = []
    snapshots = SnapshotStore()
    while True:
        edges, metrics = snapshots.save(
            edges.toDF("one", "other").where("one != other"), links=F.count("*")
        )
        n_edges = metrics["links"]
        n_partitions = max(
            estimate_num_partitions(edges.sparkSession, n_edges),
            math.ceil(n_edges / _MAX_EDGES_PER_TASK),
        )
        mappings.append(
            materialize_and_clean_shuffle(
                _contract_edges(edges, n_partitions, seed=len(mappings))
            )
        )
        if n_partitions == 1:
            return reduce(_compose_mappings, reversed(mappings))
        edges = with_component_id(
            with_component_id(edges, mappings[-1], "one", "one"),
            mappings[-1],
            "other",
            "other",
        ).distinct()


def with_component_id(
    df: DataFrame, components: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Add the component id of each vertex in ``id_col`` as ``output_col``. An isolated vertex is its own component."""
    joined = df.join(components.toDF(id_col, "known_group"), id_col, "left")
    return joined.withColumn(output_col, F.coalesce("known_group", id_col)).drop(
        "known_group"
    )


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    return materialize_and_clean_shuffle(
        with_component_id(earlier, later, "group", "group").select("member", "group")
    )


def _contract_edges(edges: DataFrame, n_partitions: int, seed: int) -> DataFrame:
    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = np.hstack(
            [
                np.empty((2, 0), np.int64),
                *(np.array(batch.columns) for batch in batches),
            ]
        )
        hashes, first_idx, vertex_idx = np.unique(
            mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(np.int64),
            True,
            True,
        )
        vertices = endpoints.ravel()[first_idx]
        roots = find_component_roots(len(hashes), *vertex_idx)
        yield pa.record_batch(
            {"member": vertices, "group": vertices[roots], "hash": hashes[roots]}
        )

    labels = edges.repartition(n_partitions).mapInArrow(
        find_local_components, "member long, group long, hash long"
    )
    return (
        labels.drop("hash")
        if n_partitions == 1
        else labels.groupBy("member").agg(F.min_by("group", "hash").alias("group"))
    )
