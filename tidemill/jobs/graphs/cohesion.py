"""Triangle, similarity and community detection jobs. Distinct vertices are neighbours if any edge connects them."""

from __future__ import annotations

import itertools
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import make_struct
from tidemill.functions.numbers import count_pairs
from tidemill.graph import census, communities, similarity, triangles
from tidemill.graph.structure import (
    VERTEX,
    symmetrize_edges,
    simple_directed,
    simple_undirected,
)
from tidemill.plans.lineage import materialize
from tidemill.sources.formats import CSV
from tidemill.sources.tables import read_table


def _read_links(spark: SparkSession, data_dir: str, edges: str | None) -> DataFrame:
    return materialize(
        simple_undirected(read_table(spark, data_dir, "graph_edges", edges))
    )


def triangle_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    edges: str | None = None,
    permute: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write every triangle and the number of directed edges between its vertices to CSV.

    Each triangle appears once with its vertices sorted or, with ``permute``, in all six permutations.
    """
    triangles_df = triangles.find_triangles(
        triangles.orient_by_degree(_read_links(spark, data_dir, edges))
    )
    arc_count = sum(F.bit_count(F.col("arcs")[side]) for side in range(3)).alias(
        "arc_count"
    )
    triangles_with_counts = triangles_df.select(
        F.sort_array("corners").alias("corners"), arc_count
    )
    corners = [F.col("corners")[index] for index in range(3)]
    vertex_orderings = itertools.permutations(corners) if permute else [corners]
    exploded_vertices = F.inline(
        F.array(
            *[
                make_struct(vertex_a=a, vertex_b=b, vertex_c=c)
                for a, b, c in vertex_orderings
            ]
        )
    )
    return CSV.store(
        triangles_with_counts.select(exploded_vertices, "arc_count"), output
    )


def local_clustering(
    spark: SparkSession, data_dir: str, *, edges: str | None = None
) -> DataFrame:
    """Compute the undirected and directed local clustering coefficients of each vertex."""
    neighbour_pair_count = count_pairs("degree")
    return triangles.compute_clustering_stats(
        triangles.orient_by_degree(_read_links(spark, data_dir, edges))
    ).select(
        VERTEX,
        "degree",
        "triangle_count",
        F.try_divide("triangle_count", neighbour_pair_count).alias("score"),
        F.try_divide("neighbour_arcs", 2 * neighbour_pair_count).alias(
            "directed_score"
        ),
    )


def graph_metrics(
    spark: SparkSession, data_dir: str, *, edges: str | None = None
) -> DataFrame:
    """Summarise the graph's size, degrees, density and clustering in one row."""
    return triangles.metrics(_read_links(spark, data_dir, edges))


def directed_graph_metrics(
    spark: SparkSession, data_dir: str, *, edges: str | None = None
) -> DataFrame:
    """Summarise the directed graph in one row: one-way and mutual pairs, degrees, density and clustering."""
    return triangles.compute_directed_metrics(_read_links(spark, data_dir, edges))


def triadic_census(
    spark: SparkSession, data_dir: str, *, edges: str | None = None
) -> DataFrame:
    """Count the vertex triples in each of the 16 directed triad types."""
    mutual_pairs, one_way_pairs = (
        F.substring("triad_type", position, 1).cast("int") for position in (1, 2)
    )
    triad_counts = census.triadic_census(_read_links(spark, data_dir, edges))
    return triad_counts.select(
        "triad_type",
        (mutual_pairs + one_way_pairs).alias("linked_pairs"),
        "triad_count",
    )


def jaccard_similarity(
    spark: SparkSession,
    data_dir: str,
    *,
    edges: str | None = None,
    minimum: Fraction = Fraction(1, 5),
    maximum: Fraction = Fraction(1),
    mirror: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write vertex pairs whose neighbour sets have a Jaccard similarity between ``minimum`` and ``maximum`` to CSV."""
    pairs = similarity.jaccard(_read_links(spark, data_dir, edges), minimum, maximum)
    return CSV.store(similarity.mirrored(pairs) if mirror else pairs, output)


def adamic_adar_similarity(
    spark: SparkSession,
    data_dir: str,
    *,
    edges: str | None = None,
    minimum_score: float = 1.0,
    minimum_ratio: float = 0.0,
    mirror: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write Adamic-Adar scores for vertex pairs to CSV. Common neighbours with a low degree carry more weight."""
    pairs = similarity.adamic_adar(
        _read_links(spark, data_dir, edges), minimum_score, minimum_ratio
    )
    return CSV.store(similarity.mirrored(pairs) if mirror else pairs, output)


def label_propagation(
    spark: SparkSession,
    data_dir: str,
    *,
    edges: str | None = None,
    iterations: int = 10,
) -> DataFrame:
    """Detect communities by label propagation: each vertex adopts the most frequent label among its in-neighbours."""
    edges_df = simple_directed(read_table(spark, data_dir, "graph_edges", edges))
    return communities.propagate_labels(edges_df, iterations).withColumnRenamed(
        "label", "community_id"
    )


def community_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    edges: str | None = None,
    iterations: int = 30,
    attenuation: float = 0.5,
) -> DataFrame:
    """Detect communities by label propagation with hop attenuation, using the maximum edge weight per vertex pair."""
    positive_weight_edges = read_table(spark, data_dir, "graph_edges", edges).where(
        F.col("weight") > 0
    )
    undirected_edges = simple_undirected(
        positive_weight_edges, F.max("weight").alias("weight")
    ).select("src", "dst", "weight")
    labels = communities.propagate_attenuated_labels(
        symmetrize_edges(undirected_edges), iterations, attenuation
    )
    return labels.withColumnRenamed("label", "community_id")
