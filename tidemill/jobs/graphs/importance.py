"""Vertex ranking jobs (PageRank and HITS). Self-loops and duplicate edges are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.graph import ranking
from tidemill.graph.structure import simple_directed
from tidemill.sources.formats import CSV
from tidemill.sources.tables import read_table


def pagerank(
    spark: SparkSession,
    data_dir: str,
    *,
    edges: str | None = None,
    damping: float = 0.85,
    iterations: int = 10,
    threshold: float | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute the PageRank of every vertex and write the scores to CSV."""
    edges_df = simple_directed(read_table(spark, data_dir, "graph_edges", edges))
    return CSV.store(ranking.pagerank(edges_df, damping, iterations, threshold), output)


def delta_pagerank(
    spark: SparkSession,
    data_dir: str,
    *,
    edges: str | None = None,
    iterations: int = 100,
    tolerance: float = 0.0001,
) -> DataFrame:
    """Compute PageRank incrementally, propagating only rank deltas above ``tolerance`` until convergence."""
    edges_df = simple_directed(read_table(spark, data_dir, "graph_edges", edges))
    return ranking.delta_pagerank(edges_df, iterations=iterations, tolerance=tolerance)


def hits_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    edges: str | None = None,
    iterations: int = 10,
    threshold: float | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute the HITS hub and authority scores of every vertex and write them to CSV."""
    edges_df = simple_directed(read_table(spark, data_dir, "graph_edges", edges))
    return CSV.store(
        ranking.hubs_and_authorities(edges_df, iterations, threshold), output
    )
