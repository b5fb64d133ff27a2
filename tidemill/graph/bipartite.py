"""One-mode projection of bipartite graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import indicator
from tidemill.functions.numbers import truncating_div
from tidemill.operators.folds import SUM
from tidemill.operators.ordered import OrderedRows, lead, partition_agg, row_number
from tidemill.plans.lineage import materialize
from tidemill.plans.sizing import get_shuffle_partitions

_BLOCK_SIZE = 256


def project(edges: DataFrame, via: str, onto: str) -> DataFrame:
    """Return one row per pair of distinct edges sharing a ``via`` vertex, with columns ``via``, ``a`` and ``b``.

    ``a`` is the edge with the smaller ``onto``. The pairs are the projection itself, so none can be pruned.
    To limit skew, each vertex's edges are split into blocks and the block pairs are spread across
    tasks, so no task holds more than two blocks of a vertex's edges at a time.
    """
    edges = materialize(edges)
    edge_struct = F.struct(onto, *edges.drop(via, onto).columns)
    ranked_edges = (
        OrderedRows.by(edges, [via], [onto])
        .add(_place=row_number(), _size=partition_agg(SUM, indicator()))
        .rows
    )
    blocks = ranked_edges.groupBy(
        via,
        truncating_div(F.col("_place") - 1, _BLOCK_SIZE).alias("block"),
        truncating_div(F.col("_size") - 1, _BLOCK_SIZE).alias("last_block"),
    ).agg(F.sort_array(F.collect_list(edge_struct)).alias("members"))
    blocks = materialize(blocks)

    replicated_blocks = blocks.select(
        via,
        F.explode(F.sequence("block", "last_block")).alias("block"),
        F.col("members").alias("lower"),
    )
    block_pairs = replicated_blocks.join(blocks, [via, "block"]).repartition(
        get_shuffle_partitions(edges.sparkSession)
    )
    left_exploded = block_pairs.select(via, F.explode("lower").alias("a"), "members")
    edge_pairs = left_exploded.select(via, "a", F.explode("members").alias("b"))
    return edge_pairs.where(F.col("a")[onto] < F.col("b")[onto])


def chain_neighbours(edges: DataFrame, via: str, onto: str) -> DataFrame:
    """Link each ``onto`` vertex to the next one in sort order that shares a ``via`` vertex. Edges must be distinct.

    This gives the same connected components as the full projection, with one link per edge instead of one per pair.
    """
    linked_edges = OrderedRows.by(edges, [via], [onto]).add(dst=lead(onto)).rows
    return linked_edges.where(F.col("dst").isNotNull()).select(
        F.col(onto).alias("src"), "dst"
    )
