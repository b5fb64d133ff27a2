"""Posting lists of sketch values, split into bounded-size cells for pairwise comparison.

Similar sets share most of their sketch values, so it is enough to index a set under its k + 1 rarest values, where k is
the number of values allowed to differ (prefix filtering). A set with that many unique values is not indexed at all,
and a line that appears in a third of all documents does not produce a long posting list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.link_groups import with_component_id
from tidemill.llm.sketches import SimilarityConfig
from tidemill.plans.lineage import materialize_and_clean_shuffle

# Target size of a posting list block, in sets or in shingles, whichever is reached first.
BLOCK_SETS = 500
SHINGLES_PER_BLOCK = 500_000


def compute_set_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the sets that could have a match, each with the ``prefix`` of shared values to index, rarest first."""
    sketch_values = sets.select("set_id", F.explode("sketch").alias("value"))
    shared_values = materialize_and_clean_shuffle(
        sketch_values.groupBy("value")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    ranked = sketch_values.join(shared_values.hint("shuffle_hash"), "value").groupBy(
        "set_id"
    )
    ranked = ranked.agg(
        F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("shared")
    )
    prefix_length = (
        F.size("shared") - similarity.required_overlap(F.col("n_shingles")) + 1
    )
    prefix = F.slice("shared", 1, prefix_length).alias("prefix")
    return materialize_and_clean_shuffle(
        sets.join(ranked, "set_id")
        .where(prefix_length > 0)
        .select(*sets.columns, prefix)
    )


def build_postings(prefixes: DataFrame) -> DataFrame:
    """Return postings for lists with two or more members: ``list``, ``set_id``, ``n_shingles`` and the ``blocks`` count.

    A list's ``pivot`` is the member with the fewest unique values. In a cluster of near duplicates, that is the member
    closest to the original.
    """
    prefix_length = F.size("prefix").alias("typical")
    postings = prefixes.select(
        "set_id", "n_shingles", prefix_length, F.explode("prefix").alias("list")
    )
    list_stats = postings.groupBy("list").agg(
        F.count("*").alias("members"),
        _required_block_count().alias("blocks"),
        F.max_by("set_id", F.struct("typical", "set_id")).alias("pivot"),
    )
    return materialize_and_clean_shuffle(
        postings.drop("typical").join(
            materialize_and_clean_shuffle(
                list_stats.where("members > 1").drop("members")
            ),
            "list",
        )
    )


def build_pivot_cells(postings: DataFrame) -> DataFrame:
    """Build one cell per block, containing the block and its list's pivot. A short list fits in a single cell."""
    per_block = postings.groupBy("list", "pivot", _block_id("blocks").alias("block"))
    blocks = per_block.agg(F.collect_list("set_id").alias("ids"))
    set_ids = F.sort_array(F.array_union("ids", F.array("pivot")))
    members = F.transform(
        set_ids, lambda set_id: F.struct(set_id.alias("set_id"), set_id.alias("group"))
    )
    return _deduplicate_cells(blocks.select("list", members.alias("members")))


def build_remaining_cells(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Build cells from block pairs that cover all pairs in a long list, except those within the pivot's component.

    ``components`` are the connected components of the matches found so far. Once a large cluster of near duplicates
    is connected to its pivot, only the few sets outside that component still need to be compared with it.
    """
    members = with_component_id(
        postings.where("blocks > 1"), components, "set_id", "group"
    )
    members = with_component_id(members, components, "pivot", "pivot_group")
    members = materialize_and_clean_shuffle(
        members.withColumn("outside", F.col("group") != F.col("pivot_group"))
    )
    is_outside = F.col("outside")
    block_counts = members.groupBy("list").agg(
        _required_block_count(is_outside).alias("outer"),
        _required_block_count(~is_outside).alias("inner"),
    )
    block_id = F.when(is_outside, _block_id("outer")).otherwise(
        F.col("outer") + _block_id("inner")
    )
    unresolved = members.join(
        materialize_and_clean_shuffle(block_counts.where("outer > 0")), "list"
    )
    blocks = unresolved.groupBy("list", "outer", "inner", block_id.alias("block"))
    blocks = materialize_and_clean_shuffle(
        blocks.agg(F.collect_list(F.struct("set_id", "group")).alias("members"))
    )

    paired_block_id = F.explode(
        F.sequence("block", F.col("outer") + F.col("inner") - 1)
    )
    outer_blocks = blocks.where("block < outer").select(
        "list", paired_block_id.alias("block"), F.col("members").alias("own")
    )
    cell_members = F.sort_array(
        F.when(F.col("own") == F.col("members"), F.col("own")).otherwise(
            F.concat("own", "members")
        )
    )
    return _deduplicate_cells(
        outer_blocks.join(blocks, ["list", "block"]).select(
            "list", cell_members.alias("members")
        )
    )


def _required_block_count(condition: Column | bool = True) -> Column:
    block_fraction = F.greatest(
        F.lit(1 / BLOCK_SETS),
        F.least(F.col("n_shingles") / SHINGLES_PER_BLOCK, F.lit(0.5)),
    )
    return F.ceil(F.sum(F.when(F.lit(condition), block_fraction).otherwise(0)))


def _block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col(block_count_col))


def _deduplicate_cells(cells: DataFrame) -> DataFrame:
    """Deduplicate cells by members, keeping the rarest value, since near duplicates co-occur in many posting lists."""
    return cells.groupBy("members").agg(F.min("list")["value"].alias("value"))
