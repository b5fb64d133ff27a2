"""Neighbourhood similarity joins that avoid enumerating all pairs of a hub's neighbours.

Adjacency lists are sorted by ascending neighbour degree. The first common neighbour of a qualifying
pair must appear early enough in both lists for the remaining entries to reach the threshold
(prefix filtering; Xiao et al. 2008). Hubs sort last, so they generate a candidate pair only if they alone
can reach the threshold. Candidate pairs are then scored exactly, hubs included.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import make_struct
from tidemill.graph.structure import symmetrize_edges, degrees, with_endpoint_degrees
from tidemill.operators.folds import SUM
from tidemill.operators.ordered import OrderedRows, remaining
from tidemill.plans.lineage import materialize
from tidemill.plans.tiles import tiled_join

# Bounds are compared as doubles, so relax them by more than any floating-point rounding error.
_PRUNING_TOLERANCE_FACTOR = 1 - 1e-9


def _build_adjacency_lists(
    edges: DataFrame, weight_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per vertex ``src`` and neighbour ``dst``, excluding neighbours of degree 1.

    ``weight`` is ``weight_fn`` of the neighbour's degree; ``rest`` is the suffix sum of weights, including that row.
    """
    edges_with_degrees = with_endpoint_degrees(
        symmetrize_edges(edges.select("src", "dst")), edges
    )
    weighted = materialize(
        edges_with_degrees.where(F.col("dst_degree") > 1)
    ).withColumn("weight", weight_fn(F.col("dst_degree")))
    return materialize(
        OrderedRows.by(weighted, ["src"], ["dst_degree", "dst"])
        .add(rest=remaining(SUM, "weight"))
        .rows
    )


def _generate_candidate_pairs(
    adjacency: DataFrame,
    min_overlap: Callable[[Column, Column], Column],
    min_degree_ratio: float,
) -> DataFrame:
    """Return the pairs that pass the prefix filter, with the weight and suffix sums of their first common neighbour.

    ``min_overlap`` maps two degrees to the required total weight of common neighbours, and must be non-decreasing
    in both. Every qualifying pair must have a degree ratio of at least ``min_degree_ratio``. The vertex with the
    lower degree is ``small``.
    """

    def get_prefix(side: str, other_degree: Column) -> DataFrame:
        prefix = adjacency.where(
            F.col("rest")
            >= _PRUNING_TOLERANCE_FACTOR
            * min_overlap(F.col("src_degree"), other_degree)
        )
        return prefix.withColumnsRenamed(
            {"src": side, "src_degree": f"{side}_degree", "rest": f"{side}_rest"}
        )

    small_prefix = get_prefix("small", F.col("src_degree"))
    large_prefix = get_prefix("large", F.col("src_degree") * min_degree_ratio).drop(
        "dst_degree", "weight"
    )
    is_ordered = F.struct("small_degree", "small") < F.struct("large_degree", "large")
    can_reach_threshold = F.least(
        "small_rest", "large_rest"
    ) >= _PRUNING_TOLERANCE_FACTOR * min_overlap(
        F.col("small_degree"), F.col("large_degree")
    )
    candidates = tiled_join(
        small_prefix, large_prefix, ["dst"], is_ordered & can_reach_threshold
    )

    degree_sum = (F.col("small_degree") + F.col("large_degree")).alias("degree_sum")
    # Weights are non-increasing along an adjacency list, so the maxima belong to the pair's first common neighbour.
    first_common_aggs = [
        F.max(column).alias(column) for column in ("small_rest", "large_rest", "weight")
    ]
    return materialize(
        candidates.groupBy("small", "large", degree_sum).agg(*first_common_aggs)
    )


def _score_pairs(pairs: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Compute ``shared_count`` and ``score`` by intersecting the suffix of ``small``'s adjacency list with ``large``'s list."""
    has_more_neighbours = F.least("small_rest", "large_rest") > F.col("weight")
    small_neighbours = (
        pairs.where(has_more_neighbours)
        .drop("weight")
        .join(adjacency.withColumnRenamed("src", "small"), "small")
    )
    large_neighbours = adjacency.select(F.col("src").alias("large"), "dst")
    common_neighbours = small_neighbours.where(
        F.col("rest") <= F.col("small_rest")
    ).join(large_neighbours, ["large", "dst"], "semi")

    pair_cols = (
        F.least("small", "large").alias("vertex_a"),
        F.greatest("small", "large").alias("vertex_b"),
        "degree_sum",
    )
    scored = common_neighbours.groupBy(*pair_cols).agg(
        F.count("*").alias("shared_count"), F.sum("weight").alias("score")
    )
    return scored.union(
        pairs.where(~has_more_neighbours).select(*pair_cols, F.lit(1), "weight")
    )


def _group_equivalent_vertices(adjacency: DataFrame) -> DataFrame:
    """Map each vertex ``src`` to its representative ``twin``: the smallest id with the same degree and adjacency list.

    Adjacency lists are compared by a 128-bit hash.
    """
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(half), "dst")).alias(half)
        for half in ("high", "low")
    ]
    signatures = materialize(
        adjacency.groupBy("src", "src_degree").agg(
            F.count("*").alias("listed"), *hashes
        )
    )
    signature_cols = signatures.drop("src").columns
    return materialize(
        signatures.join(
            materialize(
                signatures.groupBy(*signature_cols).agg(F.min("src").alias("twin"))
            ),
            signature_cols,
        )
    )


def _expand_equivalent_pairs(pairs: DataFrame, vertex_groups: DataFrame) -> DataFrame:
    left, right = (
        vertex_groups.select(
            F.col("twin").alias(f"vertex_{side}"), F.col("src").alias(side)
        )
        for side in "ab"
    )
    is_unique_pair = (F.col("vertex_a") != F.col("vertex_b")) | (
        F.col("a") < F.col("b")
    )
    left_expanded = materialize(
        tiled_join(materialize(pairs), left, ["vertex_a"], F.lit(True))
    )
    expanded = tiled_join(left_expanded, right, ["vertex_b"], is_unique_pair)
    ordered_ids = {"vertex_a": F.least("a", "b"), "vertex_b": F.greatest("a", "b")}
    return expanded.withColumns(ordered_ids).select(*pairs.columns)


def jaccard(
    edges: DataFrame,
    min_score: Fraction = Fraction(0),
    max_score: Fraction = Fraction(1),
) -> DataFrame:
    """Return the pairs with a common neighbour whose Jaccard ``score`` is between ``min_score`` and ``max_score``, inclusive.

    Equivalent vertices, such as the leaves of a hub, are scored once through a representative and expanded at the end.
    """
    full_adjacency = _build_adjacency_lists(edges, lambda _: F.lit(1))
    vertex_groups = _group_equivalent_vertices(full_adjacency)
    adjacency = materialize(
        full_adjacency.join(vertex_groups.where("src = twin"), "src", "semi")
    )
    overlap_factor = float(min_score / (1 + min_score))
    pairs = _score_pairs(
        _generate_candidate_pairs(
            adjacency,
            lambda degree_a, degree_b: overlap_factor * (degree_a + degree_b),
            float(min_score),
        ),
        adjacency,
    )
    intra_group_pairs = vertex_groups.where("src != twin").select(
        "twin", "twin", 2 * F.col("src_degree"), "listed", "listed"
    )

    intersection_size = F.col("shared_count")
    union_size = F.col("distinct_count")
    meets_min = (
        intersection_size * min_score.denominator >= union_size * min_score.numerator
    )
    meets_max = (
        intersection_size * max_score.denominator <= union_size * max_score.numerator
    )
    pairs = pairs.union(intra_group_pairs.toDF(*pairs.columns).distinct())
    pairs_with_counts = pairs.withColumn(
        "distinct_count", F.col("degree_sum") - intersection_size
    )
    scored = pairs_with_counts.select(
        "vertex_a",
        "vertex_b",
        intersection_size,
        union_size,
        (intersection_size / union_size).alias("score"),
    )
    return _expand_equivalent_pairs(scored.where(meets_min & meets_max), vertex_groups)


def adamic_adar(
    edges: DataFrame, min_score: float = 0.0, minimum_ratio: float = 0.0
) -> DataFrame:
    """Return the pairs whose ``score``, the sum of 1/ln(degree) over their common neighbours, is at least ``min_score``.

    ``minimum_ratio`` sets a second threshold, as a multiple of the mean contribution of one common neighbour to one pair.
    """
    if minimum_ratio:
        degree = F.col("degree")
        pair_count = degree * (degree - 1.0)
        mean_weight = (
            degrees(edges)
            .where(degree > 1)
            .agg(F.sum(pair_count / F.log(degree)) / F.sum(pair_count))
            .first()[0]
        )
        min_score = max(min_score, minimum_ratio * (mean_weight or 0))
    adjacency = _build_adjacency_lists(edges, lambda degree: 1 / F.log(degree))
    pairs = _score_pairs(
        _generate_candidate_pairs(adjacency, lambda *_: F.lit(min_score), 0.0),
        adjacency,
    )
    return pairs.where(F.col("score") >= min_score).drop("degree_sum")


def mirrored(pairs: DataFrame) -> DataFrame:
    """Return every pair in both orders, (a, b) and (b, a)."""
    swapped_names = {"vertex_a": "vertex_b", "vertex_b": "vertex_a"}
    swapped_pair = make_struct(
        **{column: F.col(swapped_names.get(column, column)) for column in pairs.columns}
    )
    return pairs.select(F.inline(F.array(F.struct(*pairs.columns), swapped_pair)))
