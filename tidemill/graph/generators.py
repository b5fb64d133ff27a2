"""Synthetic graph generators on the vertices 0 to n - 1, computed in parallel from numeric ranges.

The deterministic generators produce undirected graphs that list each edge once, with ``src < dst``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import indicator
from tidemill.functions.numbers import seeded_uniform, truncating_div
from tidemill.operators.ranges import explode_range

# Probability of each adjacency matrix quadrant in row-major order, as in the Graph 500 benchmark.
RMAT_QUADRANTS = (0.57, 0.19, 0.19, 0.05)


def _link_to_higher_ids(
    spark: SparkSession, num_vertices: int, targets: Sequence[Column]
) -> DataFrame:
    """Connect each vertex ``id`` to its targets that are larger and in range. Targets must be distinct."""
    candidates = F.explode(F.array(*targets).cast("array<long>"))
    edges = spark.range(num_vertices).select(
        F.col("id").alias("src"), candidates.alias("dst")
    )
    return edges.where((F.col("dst") > F.col("src")) & (F.col("dst") < num_vertices))


def empty(spark: SparkSession, num_vertices: int) -> DataFrame:
    return _link_to_higher_ids(spark, num_vertices, [])


def path(spark: SparkSession, num_vertices: int) -> DataFrame:
    return _link_to_higher_ids(spark, num_vertices, [F.col("id") + 1])


def singleton_edges(spark: SparkSession, num_vertices: int) -> DataFrame:
    """Generate disjoint edges that connect each even vertex to the next vertex."""
    return _link_to_higher_ids(spark, num_vertices, [F.col("id").bitwiseOR(1)])


def star(spark: SparkSession, num_vertices: int) -> DataFrame:
    return spark.range(1, max(num_vertices, 1)).select(
        F.lit(0).cast("long").alias("src"), F.col("id").alias("dst")
    )


def circulant(
    spark: SparkSession, num_vertices: int, offsets: Iterable[int]
) -> DataFrame:
    """Generate a circulant graph: vertices on a ring, each connected to those at the given offsets."""
    steps = (
        sorted({sign * offset % num_vertices for offset in offsets for sign in (1, -1)})
        if num_vertices
        else []
    )
    return _link_to_higher_ids(
        spark, num_vertices, [F.col("id") + step for step in steps]
    )


def cycle(spark: SparkSession, num_vertices: int) -> DataFrame:
    return circulant(spark, num_vertices, [1])


def echo(spark: SparkSession, num_vertices: int, width: int = 1) -> DataFrame:
    """Generate a circulant graph with the ``width`` largest offsets, connecting opposite sides of the ring."""
    return circulant(
        spark, num_vertices, range(num_vertices // 2, num_vertices // 2 - width, -1)
    )


def complete(spark: SparkSession, num_vertices: int) -> DataFrame:
    return explode_range(
        spark.range(num_vertices).toDF("src"),
        F.col("src") + 1,
        F.lit(num_vertices - 1),
        "dst",
    )


def grid(spark: SparkSession, shape: Sequence[int], wrap: bool = False) -> DataFrame:
    """Generate an n-dimensional lattice, or a torus if ``wrap`` is set. Ids vary fastest along the first dimension."""
    targets = []
    for dimension, size in enumerate(shape if all(shape) else ()):
        stride = math.prod(shape[:dimension])
        coordinate = truncating_div("id", stride) % size
        targets.append(F.when(coordinate < size - 1, F.col("id") + stride))
        if wrap and size > 2:
            targets.append(F.when(coordinate == 0, F.col("id") + stride * (size - 1)))
    return _link_to_higher_ids(spark, math.prod(shape), targets)


def hypercube(spark: SparkSession, dimensions: int) -> DataFrame:
    return _link_to_higher_ids(
        spark,
        1 << dimensions,
        [F.col("id").bitwiseOR(1 << bit) for bit in range(dimensions)],
    )


def rmat(
    spark: SparkSession,
    scale: int,
    edge_factor: int,
    seed: int,
    quadrant_probs: Sequence[float] = RMAT_QUADRANTS,
) -> DataFrame:
    """Generate a skewed, directed R-MAT graph on ``2 ** scale`` vertices (Chakrabarti, Zhan and Faloutsos 2004).

    Each bit of an edge's endpoints is set by sampling a quadrant. Self-loops and duplicate edges are kept.
    """
    if scale < 1:
        raise ValueError(f"the scale must be at least 1, not {scale}")
    if (
        len(quadrant_probs) != 4
        or min(quadrant_probs) < 0
        or not math.isclose(sum(quadrant_probs), 1)
    ):
        raise ValueError(
            f"four chances that add up to 1 are needed, not {quadrant_probs}"
        )
    cutoff_a, cutoff_b, cutoff_c = (sum(quadrant_probs[:count]) for count in (1, 2, 3))
    bits = (
        spark.range(edge_factor << scale)
        .toDF("edge_no")
        .withColumn("bit", F.explode(F.lit(list(range(scale)))))
    )
    draw = F.col("draw")
    bit_value = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    is_bit_set = {
        "src": draw >= cutoff_b,
        "dst": ((draw >= cutoff_a) & (draw < cutoff_b)) | (draw >= cutoff_c),
    }
    # spark.range is already partitioned by id, so summing each edge's bits needs no shuffle.
    bits_by_edge = bits.withColumn(
        "draw", seeded_uniform(seed, "edge_no", "bit")
    ).groupBy("edge_no")
    return bits_by_edge.agg(
        *[
            F.sum(indicator(condition) * bit_value).alias(endpoint)
            for endpoint, condition in is_bit_set.items()
        ]
    )
