"""Community detection by label propagation. Each vertex's label is initialized to its own id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.graph.messages import IS_OWN, propagate, message_value, routes_along
from tidemill.graph.structure import VERTEX, vertex_ids
from tidemill.plans.lineage import materialize
from tidemill.plans.sizing import get_max_slices

_TIE_TOLERANCE = 1e-9


def propagate_labels(
    edges: DataFrame,
    iterations: int,
    vertices: DataFrame | None = None,
    own_vote: bool = False,
) -> DataFrame:
    """Return each vertex's ``label`` after repeatedly adopting the most frequent label of its in-neighbours.

    Ties go to the largest label. With ``own_vote``, a vertex's current label gets one vote if no
    neighbour votes for it; otherwise such a label is kept only if the vertex receives no votes at all.
    """
    edges = materialize(edges)
    state = materialize(vertex_ids(edges, vertices)).withColumn("label", F.col(VERTEX))
    vote_count = F.greatest(F.count_if(~F.col(IS_OWN)), F.lit(int(own_vote))).alias(
        "votes"
    )
    best_label = F.max(F.struct("votes", "label"))["label"].alias("label")

    def update_labels(messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy(VERTEX, "label")
            .agg(vote_count)
            .groupBy(VERTEX)
            .agg(best_label)
        )

    with routes_along(edges, state) as routes:
        return propagate(routes, state, update_labels, iterations)


def propagate_attenuated_labels(
    edges: DataFrame, iterations: int, attenuation: float = 0.5
) -> DataFrame:
    """Return each vertex's ``label`` after label propagation with hop attenuation (Leung et al. 2009).

    ``edges`` must contain every edge in both directions, with a ``weight``. A vertex adopts the label with
    the highest sum of score times weight; sums equal up to rounding error go to the smallest label. Its new
    score is that label's highest weighted score, minus ``attenuation / step`` if the label changed.
    """
    edges = materialize(edges)
    state = materialize(vertex_ids(edges)).withColumns(
        {"label": F.col(VERTEX), "score": F.lit(1.0), "step": F.lit(1)}
    )
    num_salts = get_max_slices(edges.sparkSession)
    weighted_score = message_value(F.col("score") * F.col("weight"))
    # Keep the step number in the state so that every iteration has the same query plan.
    penalty = F.when(F.bool_or(IS_OWN), 0.0).otherwise(attenuation / F.max("step"))
    label_aggs = (
        F.sum(weighted_score).alias("total"),
        (F.max(weighted_score) - penalty).alias("score"),
        (F.max("step") + 1).alias("step"),
    )
    best_label_aggs = (
        F.min("label").alias("label"),
        F.min_by("score", "label").alias("score"),
        F.max("step").alias("step"),
    )
    is_vertex_max = _is_tied_for_max(VERTEX)
    is_bucket_max = _is_tied_for_max(VERTEX, "lane")

    def select_best_label(candidates: DataFrame) -> DataFrame:
        return (
            candidates.withColumn("leads", is_vertex_max)
            .where("leads")
            .groupBy(VERTEX)
            .agg(*best_label_aggs)
        )

    def gather(messages: DataFrame) -> DataFrame:
        return select_best_label(
            messages.repartition(VERTEX).groupBy(VERTEX, "label").agg(*label_aggs)
        )

    def gather_salted(messages: DataFrame) -> DataFrame:
        """Aggregate in two stages to handle skew, passing on only the highest totals of each salt bucket."""
        salted = messages.withColumn(
            "lane", F.pmod(F.hash("label"), F.lit(num_salts))
        ).repartition(VERTEX, "lane")
        top_labels = (
            salted.groupBy(VERTEX, "lane", "label")
            .agg(*label_aggs)
            .withColumn("leads", is_bucket_max)
            .where("leads")
        )
        return select_best_label(
            top_labels.groupBy(VERTEX, "lane", "total").agg(*best_label_aggs)
        )

    with routes_along(edges, state) as routes:
        state = propagate(
            routes, state, gather_salted if routes.has_hubs else gather, iterations
        )
    return state.select(VERTEX, "label")


def _is_tied_for_max(*partition_cols: str) -> Column:
    max_total = F.max("total").over(Window.partitionBy(*partition_cols))
    return F.col("total") >= max_total - _TIE_TOLERANCE * F.abs(max_total)
