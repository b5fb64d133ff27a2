"""Tests for graph algorithms on small, hand-checkable graphs and with high-degree vertices split for skew."""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import as_tuples, assert_same_rows, expected_rows
from tidemill.graph import bipartite, generators, ranking, similarity, triangles
from tidemill.graph.communities import propagate_attenuated_labels
from tidemill.graph.components import connected_components
from tidemill.graph.messages import IS_OWN, routes_along
from tidemill.graph.paths import shortest_distances
from tidemill.graph.structure import (
    symmetrize_edges,
    degrees,
    aggregate_edges,
    simple_undirected,
)
from tidemill.jobs.graphs.cohesion import (
    community_detection,
    jaccard_similarity,
    label_propagation,
    triangle_listing,
)


@pytest.fixture(scope="module")
def edges(spark):
    return (
        spark.createDataFrame(
            [(0, 1), (0, 2), (2, 1), (2, 3), (3, 1), (3, 4), (5, 3)],
            "src long, dst long",
        )
        .coalesce(1)
        .cache()
    )


def test_degrees_and_triangles(edges):
    stats_df = triangles.compute_clustering_stats(
        triangles.orient_by_degree(simple_undirected(edges))
    )
    expected = [(0, 2, 1), (1, 3, 2), (2, 3, 2), (3, 4, 1), (4, 1, 0), (5, 1, 0)]
    assert_same_rows(stats_df.select("vertex_id", "degree", "triangle_count"), expected)


def test_degrees_and_neighbour_aggregation(spark, edges):
    vertices_df = spark.createDataFrame([(2,), (3,), (9,)], "vertex_id long")
    assert_same_rows(
        degrees(simple_undirected(edges), vertices_df),
        [(2, 3, 1, 2), (3, 4, 2, 2), (9, 0, 0, 0)],
    )
    assert_same_rows(
        aggregate_edges(edges, "in", F.max("neighbour")),
        [(1, 3), (2, 0), (3, 5), (4, 3)],
    )


def test_shortest_distances(spark):
    pairs = [(1, 2), (1, 3), (2, 3), (3, 4), (3, 5), (4, 5), (5, 1)]
    edges_df = spark.createDataFrame(
        [(src, dst, 10.0 * src + dst) for src, dst in pairs],
        "src long, dst long, weight double",
    )
    assert_same_rows(
        shortest_distances(edges_df, 1),
        [(1, 0.0, 0), (2, 12.0, 1), (3, 13.0, 1), (4, 47.0, 2), (5, 48.0, 2)],
    )


def test_only_active_vertices_send_messages(spark, either_slicing):
    star_df = symmetrize_edges(generators.star(spark, 60))
    vertices_df = spark.range(60).toDF("vertex_id")
    with routes_along(star_df, vertices_df, sends=F.col("active")) as routes:
        for min_active_id, expected_count in ((0, 118), (1, 59), (55, 5), (60, 0)):
            messages_df = routes.deliver(
                vertices_df.withColumn("active", F.col("vertex_id") >= min_active_id)
            )
            assert tuple(
                messages_df.agg(F.count_if(IS_OWN), F.count_if(~F.col(IS_OWN))).first()
            ) == (60, expected_count)


def test_attenuated_label_propagation_single_iteration(spark):
    pairs = [(1, 2), (1, 3), (1, 4), (1, 5), (2, 6), (6, 7), (6, 8), (7, 8)]
    edges_df = spark.createDataFrame(
        [(*pair, weight + 1.0) for weight, pair in enumerate(pairs)],
        "src long, dst long, weight double",
    )
    assert_same_rows(
        propagate_attenuated_labels(symmetrize_edges(edges_df), iterations=1),
        enumerate([5, 6, 1, 1, 1, 8, 8, 7], start=1),
    )


def test_long_path_is_one_connected_component(spark):
    assert_same_rows(
        connected_components(generators.path(spark, 300)),
        [(vertex, 0, 300) for vertex in range(300)],
    )


def test_convergence_threshold_stops_iteration_early(edges):
    assert_same_rows(
        ranking.pagerank(edges, iterations=50, threshold=1.0),
        ranking.pagerank(edges, iterations=1),
    )
    converged_df = ranking.hubs_and_authorities(edges, iterations=50, threshold=1.0)
    assert_same_rows(converged_df, ranking.hubs_and_authorities(edges, iterations=2))


def test_similarity_bounds_and_mirroring(edges):
    undirected_df = simple_undirected(edges)
    jaccard_df = similarity.jaccard(undirected_df, Fraction(1, 2), Fraction(1, 2))
    assert_same_rows(
        similarity.mirrored(jaccard_df),
        [(*pair, 2, 4, 0.5) for pair in [(0, 3), (3, 0), (1, 2), (2, 1)]],
    )
    assert similarity.jaccard(undirected_df).count() == 11
    expected_top_pairs = [
        (1, 2, 2, 1 / math.log(2) + 1 / math.log(4)),
        (0, 3, 2, 2 / math.log(3)),
    ]
    assert_same_rows(
        similarity.adamic_adar(undirected_df, minimum_ratio=1.5), expected_top_pairs
    )


@pytest.mark.parametrize("job", [label_propagation, community_detection])
def test_message_passing_with_salted_hubs_matches_brute_force(
    spark, awkward, job, tiny_slices
):
    assert_same_rows(job(spark, awkward), getattr(brute_force, job.__name__)(awkward))


def test_triangle_listing_emits_all_six_permutations(spark, awkward):
    unique_triangles = as_tuples(expected_rows("triangle_listing", awkward))
    expected = [
        (*permutation, arcs)
        for *vertices, arcs in unique_triangles
        for permutation in itertools.permutations(vertices)
    ]
    assert_same_rows(triangle_listing(spark, awkward, permute=True), expected)


def test_bipartite_projection_with_degree_above_tile_size(spark):
    pairs_df = bipartite.project(
        spark.range(600).withColumn("fan", F.lit("ann")), via="fan", onto="id"
    )
    assert (
        tuple(pairs_df.agg(F.count("*"), F.count_distinct("a.id", "b.id")).first())
        == (math.comb(600, 2),) * 2
    )


def test_torus_echo_and_empty_graph_generators(spark):
    assert_same_rows(
        symmetrize_edges(generators.grid(spark, [3, 4, 2], wrap=True))
        .groupBy("src")
        .count(),
        [(n, 5) for n in range(24)],
    )
    assert_same_rows(
        symmetrize_edges(generators.echo(spark, 10, width=2)).groupBy("src").count(),
        [(n, 3) for n in range(10)],
    )
    assert generators.empty(spark, 5).isEmpty()
