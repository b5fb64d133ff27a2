"""Utilities for building, validating, simplifying and annotating graphs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import or_zero, make_struct
from tidemill.operators.ranking import with_row_index
from tidemill.plans.lineage import materialize

VERTEX = "vertex_id"


def remove_self_loops(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src") != F.col("dst"))


def simple_directed(edges: DataFrame) -> DataFrame:
    """Return the distinct ``(src, dst)`` pairs, excluding self-loops."""
    return remove_self_loops(edges).select("src", "dst").distinct()


def simple_undirected(edges: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one undirected edge per pair of adjacent vertices, with ``src < dst`` and the given aggregates.

    ``forward`` and ``backward`` indicate which of the two directions appear in the input.
    """
    endpoints = F.least("src", "dst").alias("_low"), F.greatest("src", "dst").alias(
        "_high"
    )
    is_forward = F.col("src") < F.col("dst")
    direction_flags = F.bool_or(is_forward).alias("forward"), F.bool_or(
        ~is_forward
    ).alias("backward")
    return (
        remove_self_loops(edges)
        .groupBy(*endpoints)
        .agg(*direction_flags, *aggregates)
        .withColumnsRenamed({"_low": "src", "_high": "dst"})
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, swapping ``forward`` and ``backward`` in the reversed copy."""
    swapped_names = {
        "src": "dst",
        "dst": "src",
        "forward": "backward",
        "backward": "forward",
    }
    reversed_edge = make_struct(
        **{column: F.col(swapped_names.get(column, column)) for column in edges.columns}
    )
    return edges.select(F.inline(F.array(F.struct(*edges.columns), reversed_edge)))


def vertex_ids(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Return the distinct ids of all edge endpoints and, if given, of ``vertices``."""
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias(VERTEX))
    return (
        endpoints if vertices is None else endpoints.union(vertices.select(VERTEX))
    ).distinct()


def join_vertex_attributes(
    edges: DataFrame, vertices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each vertex column onto the edges as ``src_NAME`` and ``dst_NAME``. An inner join drops dangling edges."""
    for endpoint in ("src", "dst"):
        renames = {
            column: endpoint if column == VERTEX else f"{endpoint}_{column}"
            for column in vertices.columns
        }
        edges = edges.join(vertices.withColumnsRenamed(renames), endpoint, how)
    return edges.select("src", "dst", *edges.drop("src", "dst").columns)


def flag_known_endpoints(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add ``src_known`` and ``dst_known``, indicating whether each endpoint exists in ``vertices``."""
    flagged = join_vertex_attributes(
        edges, vertices.select(VERTEX, F.lit(True).alias("known")), "left"
    )
    return flagged.fillna(False, ["src_known", "dst_known"])


def degrees(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Return each vertex's ``degree``, ``in_degree`` and ``out_degree``, given ``simple_undirected`` edges.

    If ``vertices`` is given, the result contains exactly those vertices, including isolated ones.
    """
    degree_aggs = {
        "degree": F.count("*"),
        "in_degree": F.count_if("backward"),
        "out_degree": F.count_if("forward"),
    }
    vertex_degrees = (
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias(VERTEX))
        .agg(*[count.alias(name) for name, count in degree_aggs.items()])
    )
    if vertices is None:
        return vertex_degrees
    return (
        vertices.select(VERTEX)
        .join(vertex_degrees, VERTEX, "left")
        .withColumns({name: or_zero(name) for name in degree_aggs})
    )


def with_endpoint_degrees(edges: DataFrame, undirected_edges: DataFrame) -> DataFrame:
    """Add ``src_degree`` and ``dst_degree``, computed from ``undirected_edges`` (the output of ``simple_undirected``)."""
    # Materialize first: Spark splits a hub's skewed partition only if the other join side is a plain shuffle.
    return join_vertex_attributes(
        edges, materialize(degrees(undirected_edges).select(VERTEX, "degree"))
    )


def aggregate_edges(edges: DataFrame, direction: str, *aggregates: Column) -> DataFrame:
    """Aggregate each vertex's ``out``, ``in`` or ``all`` edges. The opposite endpoint is available as ``neighbour``."""
    edges_by_direction = {
        "out": lambda: edges,
        "in": lambda: reverse_edges(edges),
        "all": lambda: symmetrize_edges(edges),
    }
    if direction not in edges_by_direction:
        raise ValueError(f"a direction is out, in or all, not {direction!r}")
    return (
        edges_by_direction[direction]()
        .withColumnsRenamed({"src": VERTEX, "dst": "neighbour"})
        .groupBy(VERTEX)
        .agg(*aggregates)
    )


def index_vertices(vertices: DataFrame) -> DataFrame:
    """Add a zero-based ``index`` column, ordered by vertex id."""
    return with_row_index(vertices, [VERTEX], "index")


def remap_vertex_ids(
    edges: DataFrame, vertices: DataFrame, new_id_col: str
) -> DataFrame:
    """Replace both endpoints of each edge with their ``new_id_col`` values from ``vertices``."""
    joined = join_vertex_attributes(edges, vertices.select(VERTEX, new_id_col))
    return joined.withColumns(
        {endpoint: F.col(f"{endpoint}_{new_id_col}") for endpoint in ("src", "dst")}
    ).select(*edges.columns)


def group_vertices(vertices: DataFrame, group_col: str) -> DataFrame:
    """Group vertices by ``group_col``, returning each group's smallest id as ``representative`` and its ``size``."""
    return vertices.groupBy(group_col).agg(
        F.min(VERTEX).alias("representative"), F.count("*").alias("size")
    )


def count_edges_between_groups(
    edges: DataFrame, vertices: DataFrame, group_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``edge_count`` per source group, target group and the edge columns in ``by``."""
    edges_with_groups = join_vertex_attributes(
        edges.select("src", "dst", *by), vertices.select(VERTEX, group_col)
    )
    return edges_with_groups.groupBy(f"src_{group_col}", f"dst_{group_col}", *by).agg(
        F.count("*").alias("edge_count")
    )
