"""Synthetic graphs sized to match the input graph, for use as metric baselines and test data."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.graph import generators
from tidemill.sources.tables import read_table


def graph_generate_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate nine standard graph topologies, each as large as possible within the input graph's vertex count.

    The complete graph uses the square root of the vertex count to keep its edge count comparable.
    """
    vertex_count = read_table(spark, data_dir, "graph_vertices").count()
    side_length = math.isqrt(vertex_count)
    edges_by_shape = {
        "path": generators.path(spark, vertex_count),
        "cycle": generators.cycle(spark, vertex_count),
        "star": generators.star(spark, vertex_count),
        "singleton": generators.singleton_edges(spark, vertex_count),
        "circulant": generators.circulant(spark, vertex_count, [1, 2, 3]),
        "echo": generators.echo(spark, vertex_count),
        "complete": generators.complete(spark, side_length),
        "grid": generators.grid(spark, [side_length, side_length]),
        "hypercube": generators.hypercube(spark, max(vertex_count.bit_length() - 1, 0)),
    }
    labelled_dfs = [
        edges.select(F.lit(shape), "src", "dst")
        for shape, edges in edges_by_shape.items()
    ]
    return reduce(DataFrame.union, labelled_dfs).toDF("shape", "vertex_a", "vertex_b")


def graph_generate_rmat(
    spark: SparkSession, data_dir: str, *, edge_factor: int = 16, seed: int = 42
) -> DataFrame:
    """Generate a skewed R-MAT random graph with the input graph's vertex count rounded up to a power of two."""
    vertex_count = read_table(spark, data_dir, "graph_vertices").count()
    return generators.rmat(
        spark, max(vertex_count - 1, 1).bit_length(), edge_factor, seed
    )
