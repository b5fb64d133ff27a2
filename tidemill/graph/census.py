"""Triadic census: count all vertex triples by directed edge pattern (Holland and Leinhardt 1976).

The digits of a triad type count its mutual, asymmetric and null dyads; a letter distinguishes types with the
same digits. Only triangles are enumerated. The other types are too numerous, so they are derived arithmetically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import sum_or_zero
from tidemill.functions.numbers import count_pairs
from tidemill.graph.structure import degrees
from tidemill.graph.triangles import (
    BACKWARD,
    FORWARD,
    SIDES,
    orient_by_degree,
    find_triangles,
)

TRIAD_TYPES = (
    "003 012 102 021D 021U 021C 111D 111U 030T 030C 201 120D 120U 120C 210 300".split()
)

# For each triangle type, the types of the three wedges obtained by removing one side at a time.
_WEDGES_BY_TRIANGLE_TYPE = {
    "030T": ["021D", "021U", "021C"],
    "030C": ["021C", "021C", "021C"],
    "120D": ["021D", "111D", "111D"],
    "120U": ["021U", "111U", "111U"],
    "120C": ["021C", "111D", "111U"],
    "210": ["201", "111D", "111U"],
    "300": ["201", "201", "201"],
}
_OPEN_TRIAD_TYPES = ["021D", "021U", "021C", "111D", "111U", "201"]
_COUNT_TYPE = "decimal(38,0)"


def triadic_census(edges: DataFrame) -> DataFrame:
    """Return the ``triad_count`` of each ``triad_type``, given ``simple_undirected`` edges."""
    counts = _count_triangles(edges).unionByName(
        _count_wedges(edges), allowMissingColumns=True
    )
    totals = counts.agg(
        *[sum_or_zero(name).cast(_COUNT_TYPE).alias(name) for name in counts.columns]
    )
    census = _add_sparse_triads(_subtract_closed_wedges(totals))
    return census.unpivot([], TRIAD_TYPES, "triad_type", "triad_count")


def _count_triangles(edges: DataFrame) -> DataFrame:
    """Return a single row with the number of triangles of each type."""
    num_sources = _count_asymmetric_endpoints(FORWARD, BACKWARD)
    num_targets = _count_asymmetric_endpoints(BACKWARD, FORWARD)
    mutual_dyads = 3 - F.size(F.array_remove("arcs", FORWARD + BACKWARD))
    triangle_type = (
        F.when(mutual_dyads == 3, "300")
        .when(mutual_dyads == 2, "210")
        .when(
            mutual_dyads == 1,
            F.when(num_sources == 1, "120D")
            .when(num_targets == 1, "120U")
            .otherwise("120C"),
        )
        .otherwise(F.when(num_sources == 3, "030C").otherwise("030T"))
    )
    pattern_counts = (
        find_triangles(orient_by_degree(edges))
        .groupBy("arcs")
        .count()
        .withColumn("type", triangle_type)
    )
    return pattern_counts.agg(
        *[
            F.sum(F.when(F.col("type") == name, F.col("count"))).alias(name)
            for name in _WEDGES_BY_TRIANGLE_TYPE
        ]
    )


def _count_asymmetric_endpoints(first_direction: int, second_direction: int) -> Column:
    """Count the distinct triangle vertices that are the selected endpoint of an asymmetric edge.

    An edge in ``first_direction`` selects its first endpoint, and one in ``second_direction`` its second.
    """
    endpoints = [
        F.when(F.col("arcs")[side] == first_direction, first).when(
            F.col("arcs")[side] == second_direction, second
        )
        for side, (first, second) in enumerate(SIDES)
    ]
    return F.size(F.array_distinct(F.array_compact(F.array(*endpoints))))


def _count_wedges(edges: DataFrame) -> DataFrame:
    """Return a single row with counts of wedges (edge pairs sharing a vertex) by type, plus vertex and edge totals."""
    mutual = F.col("in_degree") + F.col("out_degree") - F.col("degree")
    out_only = F.col("out_degree") - mutual
    in_only = F.col("in_degree") - mutual
    per_vertex_counts = {
        "021D": count_pairs(out_only),
        "021U": count_pairs(in_only),
        "021C": out_only * in_only,
        "111D": mutual * in_only,
        "111U": mutual * out_only,
        "201": count_pairs(mutual),
        "vertices": F.lit(1),
        "one_way_pairs": out_only,
        "mutual_ends": mutual,
    }
    return degrees(edges).agg(
        *[
            F.sum(count.cast(_COUNT_TYPE)).alias(name)
            for name, count in per_vertex_counts.items()
        ]
    )


def _subtract_closed_wedges(totals: DataFrame) -> DataFrame:
    """Subtract the wedges that belong to a triangle, leaving the open triad counts."""
    closed_counts = {
        name: sum(
            F.col(triangle) * wedges.count(name)
            for triangle, wedges in _WEDGES_BY_TRIANGLE_TYPE.items()
        )
        for name in _OPEN_TRIAD_TYPES
    }
    return totals.withColumns(
        {name: F.col(name) - closed_counts[name] for name in _OPEN_TRIAD_TYPES}
    )


def _add_sparse_triads(totals: DataFrame) -> DataFrame:
    """Add the counts of single-edge triads (012, 102) and empty triads (003).

    Each edge belongs to one triad per remaining vertex, and is the only edge in those not counted as connected.
    """
    connected_types = [*_OPEN_TRIAD_TYPES, *_WEDGES_BY_TRIANGLE_TYPE]
    num_vertices = F.col("vertices")

    def count_single_edge_triads(num_edges: Column, digit_index: int) -> Column:
        return num_edges * (num_vertices - 2) - sum(
            F.col(name) * int(name[digit_index]) for name in connected_types
        )

    mutual_dyads = (F.col("mutual_ends") / 2).cast(_COUNT_TYPE)
    single_edge_counts = {
        "102": count_single_edge_triads(mutual_dyads, digit_index=0),
        "012": count_single_edge_triads(F.col("one_way_pairs"), digit_index=1),
    }
    total_triads = (num_vertices * (num_vertices - 1) * (num_vertices - 2) / 6).cast(
        _COUNT_TYPE
    )
    empty_triads = total_triads - sum(
        F.col(name) for name in [*connected_types, *single_edge_counts]
    )
    return totals.withColumns(single_edge_counts).withColumn("003", empty_triads)
